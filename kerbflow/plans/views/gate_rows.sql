SELECT * FROM gate_log
WHERE vehicle_id IS NOT NULL AND parking_lot_id IS NOT NULL AND logged_at IS NOT NULL
    AND activity_type IN ('in', 'out', 'exit')
