WITH winners AS (
    SELECT * FROM space_updates QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
)
SELECT p.id, p.parking_lot_id,
    CASE WHEN u.id IS NULL THEN p.state ELSE u.state END AS state,
    CASE WHEN u.id IS NULL THEN p.vehicle_id ELSE u.vehicle_id END AS vehicle_id,
    CASE WHEN u.id IS NULL THEN p.updated_at ELSE u.updated_at END AS updated_at
FROM stored_spaces p LEFT JOIN winners u ON u.id = p.id
