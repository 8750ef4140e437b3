WITH checked AS (
    SELECT 'activity_messages' AS source_table, seq, msg_value, body, concat_ws(',',
        if(activity_type IS NULL, 'activity_type', NULL), if(activity_log_id IS NULL, 'id', NULL),
        if(parking_lot_id IS NULL, 'parking_lot_id', NULL), if(logged_at IS NULL, 'timestamp', NULL),
        if(vehicle_id IS NULL, 'vehicle_id', NULL)) AS bad
    FROM activities
    UNION ALL
    SELECT 'vehicle_messages', seq, msg_value, body, concat_ws(',',
        if(created_at IS NULL, 'created_at', NULL), if(id IS NULL, 'id', NULL),
        if(is_tracked IS NULL, 'is_tracked', NULL), if(license_plate IS NULL, 'license_plate', NULL),
        if(owner_id IS NULL, 'owner_id', NULL), if(vehicle_type IS NULL, 'vehicle_type', NULL))
    FROM vehicle_changes
    UNION ALL
    SELECT 'sensor_messages', seq, msg_value, body, concat_ws(',',
        if(created_at IS NULL, 'created_at', NULL), if(sensor_id IS NULL, 'id', NULL),
        if(state IS NULL, 'state', NULL))
    FROM readings
)
SELECT source_table, seq,
    CASE WHEN msg_value IS NULL THEN 'no_value' WHEN body IS NULL THEN 'not_object' ELSE 'bad_fields' END AS reason,
    CASE WHEN body IS NOT NULL THEN bad END AS bad_fields, msg_value
FROM checked
WHERE bad <> ''
