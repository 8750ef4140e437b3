WITH compared AS (
    SELECT coalesce(t.id, m.activity_log_id) AS id, count(t.id) > 0 AS in_table, count(m.seq) AS messages,
        bool_or(t.activity_type IS DISTINCT FROM m.activity_type
            OR t.vehicle_id IS DISTINCT FROM m.vehicle_id
            OR t.parking_lot_id IS DISTINCT FROM m.parking_lot_id
            OR date_trunc('millisecond', t.logged_at) IS DISTINCT FROM m.logged_at) AS differs
    FROM gate_log t
    FULL JOIN (SELECT * FROM activities WHERE activity_log_id IS NOT NULL) m ON m.activity_log_id = t.id
    GROUP BY 1
)
SELECT id,
    CASE WHEN messages = 0 THEN
            CASE WHEN id <= (SELECT last_id FROM capture_cursors WHERE source_table = 'activity_logs')
                THEN 'missed' END
        WHEN NOT in_table THEN 'deleted'
        WHEN differs THEN 'differs'
        WHEN messages > 1 THEN 'repeated' END AS finding,
    messages
FROM compared
WHERE finding IS NOT NULL
