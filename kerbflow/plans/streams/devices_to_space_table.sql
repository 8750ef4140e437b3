WITH winners AS (
    SELECT s.parking_space_id AS id, r.state, r.vehicle_id, r.created_at AS updated_at
    FROM device_readings r JOIN sensors s ON s.id = r.sensor_id
    WHERE s.is_active AND r.state IS NOT NULL AND r.created_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY s.parking_space_id ORDER BY seq DESC) = 1
)
SELECT p.id, p.parking_lot_id,
    CASE WHEN u.id IS NULL THEN p.state ELSE u.state END AS state,
    CASE WHEN u.id IS NULL THEN p.vehicle_id ELSE u.vehicle_id END AS vehicle_id,
    CASE WHEN u.id IS NULL THEN p.updated_at ELSE u.updated_at END AS updated_at
FROM stored_spaces p LEFT JOIN winners u ON u.id = p.id
