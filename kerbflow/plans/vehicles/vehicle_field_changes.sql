WITH fields AS (
    SELECT id, changed_at,
        unnest(['license_plate', 'vehicle_type', 'is_tracked', 'owner_id']) AS field_name,
        unnest([license_plate, vehicle_type, is_tracked::VARCHAR, owner_id::VARCHAR]) AS new_value
    FROM versions
)
SELECT id, changed_at, field_name, lag(new_value) OVER w AS old_value, new_value
FROM fields
WINDOW w AS (PARTITION BY id, field_name ORDER BY changed_at)
QUALIFY row_number() OVER w > 1 AND old_value IS DISTINCT FROM new_value
