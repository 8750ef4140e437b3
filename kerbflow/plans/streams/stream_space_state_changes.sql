SELECT seq, parking_space_id, state, vehicle_id, created_text AS updated_at, lag(state) OVER w AS previous_state
FROM active_readings
WHERE state IS NOT NULL AND parking_space_id IS NOT NULL
WINDOW w AS (PARTITION BY parking_space_id ORDER BY seq)
QUALIFY previous_state IS DISTINCT FROM state OR lag(vehicle_id) OVER w IS DISTINCT FROM vehicle_id
