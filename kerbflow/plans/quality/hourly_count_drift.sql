WITH sides AS (
    SELECT vehicle_id, logged_at, true AS from_topic FROM activities
    UNION ALL
    SELECT vehicle_id, logged_at, false FROM gate_log
    WHERE id <= (SELECT last_id FROM capture_cursors WHERE source_table = 'activity_logs')
)
SELECT date_trunc('hour', logged_at) AS hour_start, vehicle_type,
    count(*) FILTER (from_topic) AS streamed, count(*) FILTER (NOT from_topic) AS recounted,
    streamed - recounted AS drift
FROM sides s JOIN vehicles v ON v.id = s.vehicle_id
WHERE logged_at IS NOT NULL AND vehicle_type IN ('car', 'motorbike', 'truck')
GROUP BY 1, 2
HAVING drift <> 0
