WITH plated AS (SELECT s.*, p.plate FROM closed_stays s JOIN plates p ON p.id = s.vehicle_id)
SELECT a.entry_id, a.vehicle_id, a.plate, a.parking_lot_id, a.entered_at,
    count(DISTINCT b.vehicle_id) AS other_vehicles
FROM plated a JOIN plated b ON b.plate = a.plate AND b.vehicle_id <> a.vehicle_id
WHERE b.entered_at <= a.entered_at AND a.entered_at < b.left_at
GROUP BY ALL
