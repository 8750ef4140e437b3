SELECT parking_lot_id, date_trunc('hour', event_time) AS hour_start,
    CASE WHEN activity_type = 'in' THEN 'in' WHEN activity_type IN ('out', 'exit') THEN 'out'
        ELSE 'other' END AS direction,
    count(*) FILTER (vehicle_type = 'car') AS car,
    count(*) FILTER (vehicle_type = 'motorbike') AS motorbike,
    count(*) FILTER (vehicle_type = 'truck') AS truck,
    count(*) FILTER (vehicle_type = 'bicycle') AS bicycle,
    count(*) FILTER (coalesce(vehicle_type, '') NOT IN ('car', 'motorbike', 'truck', 'bicycle')) AS other_type
FROM activities a JOIN vehicles v ON v.id = a.vehicle_id
WHERE event_time IS NOT NULL AND parking_lot_id IS NOT NULL
GROUP BY 1, 2, 3
