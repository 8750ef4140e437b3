WITH logs AS (
    SELECT 'activity_messages' AS source_table, * FROM activity_messages
    UNION ALL SELECT 'vehicle_messages', * FROM vehicle_messages
    UNION ALL SELECT 'sensor_messages', * FROM sensor_messages
), bodies AS (
    SELECT source_table, make_timestamp(epoch_us(arrived_at)) AS arrived_at,
        CASE WHEN json_valid(msg_value)
            THEN CASE WHEN json_type(msg_value) = 'OBJECT' THEN msg_value::JSON END END AS body
    FROM logs
), fields AS (
    SELECT source_table, arrived_at, unnest(json_keys(body)) AS field_name, unnest(json_type(body, '$.*')) AS kind
    FROM bodies
    UNION ALL
    SELECT source_table, arrived_at, '', 'unreadable' FROM bodies WHERE body IS NULL
)
SELECT source_table, field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind) END AS json_kind,
    count(*) AS messages, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM fields
GROUP BY 1, 2, 3
