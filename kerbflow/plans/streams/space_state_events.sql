SELECT seq, parking_space_id::VARCHAR AS msg_key,
    '{' || concat_ws(',',
        '"vehicle_id":' || vehicle_id,
        '"state":' || to_json(state),
        '"updated_at":' || to_json(created_text)) || '}' AS msg_value
FROM active_readings
