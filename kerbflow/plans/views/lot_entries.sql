SELECT * FROM gate_log WHERE activity_type = 'in' AND parking_lot_id IS NOT NULL AND logged_at IS NOT NULL
