SELECT seq, make_timestamp(epoch_us(arrived_at)) AS arrived_at, msg_value, body,
    body ->> '$.id' AS sensor_id,
    CASE WHEN json_type(body, '$.vehicle_id') LIKE '%BIGINT'
        THEN TRY_CAST(body ->> '$.vehicle_id' AS BIGINT) END AS vehicle_id,
    body ->> '$.state' AS state,
    body ->> '$.created_at' AS created_text,
    CASE WHEN regexp_full_match(created_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{6}')
        THEN TRY_CAST(created_text AS TIMESTAMP) END AS created_at
FROM (
    SELECT *, CASE WHEN json_valid(msg_value)
        THEN CASE WHEN json_type(msg_value) = 'OBJECT' THEN msg_value::JSON END END AS body
    FROM device_messages
    WHERE regexp_full_match(device_topic, 'sensors*'))
