SELECT seq, arrived_at, sensor_id, vehicle_id, state, created_at, created_at::DATE AS reading_date
FROM readings
WHERE sensor_id IS NOT NULL AND state IS NOT NULL AND created_at IS NOT NULL
