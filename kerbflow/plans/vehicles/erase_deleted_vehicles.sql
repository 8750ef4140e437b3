WITH logs AS (
    SELECT 'vehicle_messages' AS source_table, seq, msg_value, ['$.id'] AS paths FROM vehicle_messages
    UNION ALL SELECT 'activity_messages', seq, msg_value, ['$.vehicle_id'] FROM activity_messages
    UNION ALL SELECT 'sensor_messages', seq, msg_value, ['$.vehicle_id'] FROM sensor_messages
    UNION ALL SELECT 'device_messages', seq, msg_value, ['$.vehicle_id'] FROM device_messages
    UNION ALL SELECT 'space_state_messages', seq, msg_value, ['$.vehicle_id'] FROM space_state_messages
    UNION ALL SELECT 'space_envelopes', seq, msg_value, ['$.payload.vehicle_id', '$.vehicle_id'] FROM space_envelopes
), named AS (
    SELECT source_table, seq AS row_id, coalesce(ids[1], ids[2]) AS vehicle_id
    FROM (
        SELECT *, list_transform(paths, lambda path:
            CASE WHEN json_type(body, path) LIKE '%BIGINT'
                    OR json_type(body, path) = 'VARCHAR' AND regexp_full_match(body ->> path, '[0-9]{1,18}')
                THEN TRY_CAST(body ->> path AS BIGINT) END) AS ids
        FROM (SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value::JSON END AS body FROM logs))
), deleted AS (
    SELECT vehicle_id FROM named WHERE source_table = 'vehicle_messages' EXCEPT SELECT id FROM vehicles
), stored AS (
    SELECT 'activity_logs' AS source_table, id, vehicle_id FROM activity_logs
    UNION ALL SELECT 'parking_spaces', id, vehicle_id FROM parking_spaces
)
SELECT * FROM named ANTI JOIN deleted USING (vehicle_id)
UNION ALL
SELECT source_table, id, CASE WHEN d.vehicle_id IS NULL THEN s.vehicle_id END
FROM stored s LEFT JOIN deleted d ON d.vehicle_id = s.vehicle_id
