SELECT msg_key, json_object('car', car, 'motorbike', motorbike, 'truck', truck)::VARCHAR AS msg_value,
    car, motorbike, truck
FROM (
    SELECT strftime(event_time, '%Y-%m-%d %H:00:00') AS msg_key,
        count(*) FILTER (vehicle_type = 'car') AS car,
        count(*) FILTER (vehicle_type = 'motorbike') AS motorbike,
        count(*) FILTER (vehicle_type = 'truck') AS truck
    FROM activities a JOIN vehicles v ON v.id = a.vehicle_id
    WHERE event_time IS NOT NULL
    GROUP BY 1)
