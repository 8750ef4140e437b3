SELECT * FROM active_readings
WHERE state IN ('in', 'out') AND created_at IS NOT NULL AND parking_space_id IS NOT NULL
