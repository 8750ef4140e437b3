SELECT max(seq) AS last_seq, arrived_at::DATE AS arrival_date,
    CASE WHEN arrived_at::DATE < DATE '2025-03-31' - 30 THEN 'summary' ELSE 'raw' END AS tier,
    sensor_id, count(*) AS messages,
    count(*) FILTER (state = 'in') AS in_messages, count(*) FILTER (state = 'out') AS out_messages,
    last(msg_value ORDER BY seq) AS last_msg_value
FROM readings
GROUP BY arrival_date, tier, sensor_id, CASE WHEN arrived_at::DATE >= DATE '2025-03-31' - 30 THEN seq END
