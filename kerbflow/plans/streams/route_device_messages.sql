SELECT seq, device_topic, 'sensors' AS topic, msg_value
FROM device_messages
WHERE regexp_full_match(device_topic, 'sensors*')
