SELECT *, date_trunc('second', logged_at) AS event_time
FROM (
    SELECT seq, make_timestamp(epoch_us(arrived_at)) AS arrived_at, msg_value, body,
        CASE WHEN json_type(body, '$.id') LIKE '%BIGINT'
            THEN TRY_CAST(body ->> '$.id' AS BIGINT) END AS activity_log_id,
        body ->> '$.activity_type' AS activity_type,
        CASE WHEN json_type(body, '$.vehicle_id') LIKE '%BIGINT'
            THEN TRY_CAST(body ->> '$.vehicle_id' AS BIGINT) END AS vehicle_id,
        CASE WHEN json_type(body, '$.parking_lot_id') LIKE '%BIGINT'
            THEN TRY_CAST(body ->> '$.parking_lot_id' AS BIGINT) END AS parking_lot_id,
        CASE WHEN json_type(body, '$.timestamp') LIKE '%BIGINT'
            THEN TRY_CAST(body ->> '$.timestamp' AS BIGINT) END AS ms,
        CASE WHEN ms BETWEEN 0 AND 253402300799999 THEN make_timestamp(ms * 1000) END AS logged_at
    FROM (
        SELECT *, CASE WHEN json_valid(msg_value)
            THEN CASE WHEN json_type(msg_value) = 'OBJECT' THEN msg_value::JSON END END AS body
        FROM activity_messages))
