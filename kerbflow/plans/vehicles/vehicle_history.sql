WITH run_starts AS (
    SELECT *, to_json([license_plate, vehicle_type, is_tracked::VARCHAR, owner_id::VARCHAR]) AS content
    FROM versions
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY id ORDER BY changed_at)
)
SELECT id, (row_number() OVER w)::INT AS version_number, license_plate, vehicle_type, is_tracked, owner_id,
    changed_at AS valid_from, lead(changed_at) OVER w AS valid_to
FROM run_starts
WINDOW w AS (PARTITION BY id ORDER BY changed_at)
