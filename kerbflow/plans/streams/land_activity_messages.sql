SELECT seq, activity_log_id, activity_type, vehicle_id, parking_lot_id, event_time, event_time::DATE AS event_date
FROM activities
WHERE activity_log_id IS NOT NULL AND activity_type IS NOT NULL AND vehicle_id IS NOT NULL
    AND parking_lot_id IS NOT NULL AND event_time IS NOT NULL
