SELECT id, coalesce(updated_at, created_at) AS changed_at, 'jdbc_vehicles' AS topic, NULL::VARCHAR AS msg_key,
    json_object('id', id, 'license_plate', license_plate, 'vehicle_type', vehicle_type,
        'created_at', epoch_us(date_trunc('millisecond', created_at)) // 1000,
        'updated_at', epoch_us(date_trunc('millisecond', updated_at)) // 1000,
        'is_tracked', is_tracked, 'owner_id', owner_id)::VARCHAR AS msg_value
FROM registry
LEFT JOIN capture_cursors c ON c.source_table = 'vehicles'
WHERE changed_at IS NOT NULL AND (
    c.last_time IS NULL
    OR epoch_us(changed_at) > epoch_us(c.last_time)
    OR epoch_us(changed_at) = epoch_us(c.last_time) AND coalesce(id > c.last_id, true))
