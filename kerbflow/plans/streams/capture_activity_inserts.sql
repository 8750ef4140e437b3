SELECT id, 'jdbc_activity_logs' AS topic, NULL::VARCHAR AS msg_key,
    json_object('id', id, 'activity_type', activity_type, 'vehicle_id', vehicle_id,
        'timestamp', epoch_us(date_trunc('millisecond', logged_at)) // 1000,
        'parking_lot_id', parking_lot_id)::VARCHAR AS msg_value
FROM gate_log
WHERE coalesce(id > (SELECT last_id FROM capture_cursors WHERE source_table = 'activity_logs'), true)
