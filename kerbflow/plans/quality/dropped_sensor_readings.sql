SELECT sensor_id,
    CASE WHEN sensor_id IS NULL THEN 'no_id' WHEN s.id IS NULL THEN 'unknown'
        WHEN s.is_active IS NOT TRUE THEN 'inactive' WHEN s.parking_space_id IS NULL THEN 'no_space' END AS reason,
    count(*) AS messages, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM readings r LEFT JOIN sensors s ON s.id = r.sensor_id
WHERE reason IS NOT NULL
GROUP BY 1, 2
