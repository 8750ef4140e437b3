WITH affected AS (
    SELECT DISTINCT logged_at::DATE AS event_date
    FROM gate_log
    WHERE logged_at IS NOT NULL
        AND coalesce(id > (SELECT last_id FROM capture_cursors WHERE source_table = 'activity_logs'), true)
), archived AS (
    SELECT event_time::DATE AS event_date, activity_log_id AS id, activity_type, vehicle_id, parking_lot_id,
        event_time, 'topic' AS origin
    FROM activities
    WHERE activity_log_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY activity_log_id ORDER BY seq) = 1
)
SELECT * FROM archived WHERE event_date NOT IN (SELECT event_date FROM affected)
UNION ALL
SELECT logged_at::DATE, id, activity_type, vehicle_id, parking_lot_id, date_trunc('second', logged_at), 'database'
FROM gate_log
WHERE logged_at::DATE IN (SELECT event_date FROM affected)
