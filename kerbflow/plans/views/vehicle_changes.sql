SELECT seq, make_timestamp(epoch_us(arrived_at)) AS arrived_at, msg_value, body,
    CASE WHEN json_type(body, '$.id') LIKE '%BIGINT' THEN TRY_CAST(body ->> '$.id' AS BIGINT) END AS id,
    body ->> '$.license_plate' AS license_plate,
    body ->> '$.vehicle_type' AS vehicle_type,
    CASE WHEN json_type(body, '$.is_tracked') = 'BOOLEAN' THEN (body ->> '$.is_tracked') = 'true' END AS is_tracked,
    CASE WHEN json_type(body, '$.owner_id') LIKE '%BIGINT'
        THEN TRY_CAST(body ->> '$.owner_id' AS BIGINT) END AS owner_id,
    CASE WHEN json_type(body, '$.created_at') LIKE '%BIGINT'
        THEN TRY_CAST(body ->> '$.created_at' AS BIGINT) END AS created_ms,
    CASE WHEN json_type(body, '$.updated_at') LIKE '%BIGINT'
        THEN TRY_CAST(body ->> '$.updated_at' AS BIGINT) END AS updated_ms,
    CASE WHEN created_ms BETWEEN 0 AND 253402300799999 THEN make_timestamp(created_ms * 1000) END AS created_at,
    CASE WHEN updated_ms BETWEEN 0 AND 253402300799999 THEN make_timestamp(updated_ms * 1000) END AS updated_at
FROM (
    SELECT *, CASE WHEN json_valid(msg_value)
        THEN CASE WHEN json_type(msg_value) = 'OBJECT' THEN msg_value::JSON END END AS body
    FROM vehicle_messages)
