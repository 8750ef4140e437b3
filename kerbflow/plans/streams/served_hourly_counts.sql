SELECT 'parking_lot_vehicle:' || msg_key AS hash_key, field_name, arg_max(field_value, seq) AS field_value
FROM (
    SELECT seq, msg_key, unnest(json_keys(body)) AS field_name, unnest(body ->> '$.*') AS field_value
    FROM (
        SELECT *, CASE WHEN json_valid(msg_value)
            THEN CASE WHEN json_type(msg_value) = 'OBJECT' THEN msg_value::JSON END END AS body
        FROM hourly_count_messages))
WHERE msg_key IS NOT NULL AND field_value IS NOT NULL
GROUP BY 1, 2
