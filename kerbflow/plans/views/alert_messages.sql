SELECT activity_log_id::VARCHAR AS msg_key,
    '{' || concat_ws(',',
        '"vehicle_id":' || vehicle_id,
        '"license_plate":' || to_json(license_plate),
        '"parking_lot_id":' || parking_lot_id,
        '"timestamp":"' || strftime(event_time, '%Y-%m-%dT%H:%M:%S.000Z') || '"',
        '"activity_type":' || to_json(activity_type),
        '"owner_id":' || owner_id) || '}' AS msg_value
FROM version_matches
WHERE is_tracked
