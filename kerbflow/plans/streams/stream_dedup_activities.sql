SELECT activity_log_id, seq, activity_type, vehicle_id, parking_lot_id, event_time
FROM activities
WHERE activity_log_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY activity_log_id ORDER BY seq) = 1
