WITH sightings AS (
    SELECT sensor_id, vehicle_id, (
        SELECT CASE WHEN g.activity_type = 'in' THEN g.parking_lot_id END FROM gate_rows g
        WHERE g.vehicle_id = r.vehicle_id AND g.logged_at <= r.created_at
        ORDER BY g.logged_at DESC, g.id DESC LIMIT 1) AS lot
    FROM readings r
    WHERE state = 'in' AND vehicle_id IS NOT NULL AND created_at IS NOT NULL AND sensor_id IS NOT NULL
        AND sensor_id NOT IN (
            SELECT s.id FROM sensors s JOIN parking_spaces p ON p.id = s.parking_space_id
            WHERE p.parking_lot_id IS NOT NULL)
), winners AS (
    SELECT sensor_id, lot, count(DISTINCT vehicle_id) AS votes FROM sightings WHERE lot IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY votes DESC, lot) = 1
)
SELECT sensor_id, w.lot AS parking_lot_id, coalesce(w.votes, 0) AS votes, count(DISTINCT vehicle_id) AS sighted_vehicles
FROM sightings LEFT JOIN winners w USING (sensor_id)
GROUP BY 1, 2, 3
