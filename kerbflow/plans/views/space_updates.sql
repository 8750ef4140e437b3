SELECT * FROM (
    SELECT seq,
        CASE WHEN json_type(key_body, '$.payload.id') LIKE '%BIGINT'
            THEN TRY_CAST(key_body ->> '$.payload.id' AS BIGINT) END AS id,
        body ->> '$.payload.state' AS state,
        CASE WHEN json_type(body, '$.payload.vehicle_id') LIKE '%BIGINT'
            THEN TRY_CAST(body ->> '$.payload.vehicle_id' AS BIGINT) END AS vehicle_id,
        body ->> '$.payload.updated_at' AS updated_text,
        CASE WHEN regexp_full_match(updated_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{6}')
            THEN TRY_CAST(updated_text AS TIMESTAMP) END AS updated_at
    FROM (
        SELECT seq,
            CASE WHEN json_valid(msg_key) THEN msg_key::JSON END AS key_body,
            CASE WHEN json_valid(msg_value) THEN msg_value::JSON END AS body
        FROM space_envelopes))
WHERE id IS NOT NULL AND state IS NOT NULL AND updated_at IS NOT NULL
