SELECT 'parking_lot_vehicle:' || strftime(a.logged_at, '%Y-%m-%d %H:00:00') AS hash_key,
    (count(*) FILTER (vehicle_type = 'car'))::VARCHAR AS car,
    (count(*) FILTER (vehicle_type = 'motorbike'))::VARCHAR AS motorbike,
    (count(*) FILTER (vehicle_type = 'truck'))::VARCHAR AS truck
FROM gate_log a JOIN vehicles v ON v.id = a.vehicle_id
WHERE a.logged_at IS NOT NULL
GROUP BY 1
