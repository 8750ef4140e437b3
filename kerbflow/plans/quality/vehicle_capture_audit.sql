WITH last_versions AS (
    SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC) = 1
), table_rows AS (
    SELECT *, date_trunc('millisecond', coalesce(updated_at, created_at)) AS changed_at FROM registry
)
SELECT coalesce(t.id, v.id) AS id,
    CASE WHEN t.id IS NULL THEN 'deleted'
        WHEN v.id IS NULL THEN 'never_sent'
        WHEN t.changed_at > v.changed_at THEN 'behind'
        WHEN t.license_plate IS DISTINCT FROM v.license_plate OR t.vehicle_type IS DISTINCT FROM v.vehicle_type
            OR t.is_tracked IS DISTINCT FROM v.is_tracked OR t.owner_id IS DISTINCT FROM v.owner_id
            THEN 'differs' END AS finding,
    t.changed_at AS table_changed_at, v.changed_at AS topic_changed_at
FROM table_rows t FULL JOIN last_versions v ON v.id = t.id
WHERE finding IS NOT NULL
