WITH RECURSIVE carried AS (
    SELECT * FROM plates
    UNION
    SELECT id, nullif(translate(license_plate, 'abcdefghijklmnopqrstuvwxyz -', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '')
    FROM vehicle_changes WHERE id IS NOT NULL
), links AS (
    SELECT DISTINCT a.id AS src, b.id AS dst FROM carried a JOIN carried b USING (plate)
), reached AS (
    SELECT id, id AS other FROM carried
    UNION
    SELECT r.id, l.dst FROM reached r JOIN links l ON l.src = r.other
)
SELECT id AS vehicle_id, min(other) AS group_id, count(DISTINCT other) AS group_size FROM reached GROUP BY 1
