SELECT seq,
    '{"schema":{"type":"struct","fields":[{"type":"int64","optional":false,"field":"id"}],'
        || '"optional":false,"name":"parking_space_id_schema"},"payload":{"id":'
        || TRY_CAST(m.msg_key AS BIGINT) || '}}' AS msg_key,
    '{"schema":{"type":"struct","fields":[{"type":"string","optional":false,"field":"state"},'
        || '{"type":"int64","optional":true,"field":"vehicle_id"},'
        || '{"type":"string","optional":false,"field":"updated_at"}],'
        || '"optional":false,"name":"parking_state_schema"},"payload":' || m.msg_value || '}' AS msg_value
FROM space_state_messages m
WHERE regexp_full_match(m.msg_key, '-?[0-9]+') AND TRY_CAST(m.msg_key AS BIGINT) IS NOT NULL
    AND json_valid(m.msg_value)
