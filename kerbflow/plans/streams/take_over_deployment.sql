WITH moves AS (
    SELECT vehicle_id, event_time FROM activities WHERE event_time IS NOT NULL
    UNION ALL
    SELECT vehicle_id, date_trunc('second', logged_at)
    FROM gate_log LEFT JOIN capture_cursors c ON c.source_table = 'activity_logs'
    WHERE logged_at >= TIMESTAMP '1970-01-01' AND coalesce(id > c.last_id, true)
), tracked AS (
    SELECT id, date_trunc('second', updated_at) AS since FROM vehicle_changes WHERE is_tracked
    UNION ALL
    SELECT id, date_trunc('second', updated_at)
    FROM registry LEFT JOIN capture_cursors c ON c.source_table = 'vehicles'
    WHERE is_tracked AND updated_at >= TIMESTAMP '1970-01-01' AND (
        c.last_time IS NULL
        OR epoch_us(updated_at) > epoch_us(c.last_time)
        OR epoch_us(updated_at) = epoch_us(c.last_time) AND coalesce(id > c.last_id, true))
), findings AS (
    SELECT event_time, vehicle_type, false AS alerted FROM moves JOIN vehicles v ON v.id = vehicle_id
    UNION ALL
    SELECT event_time, NULL, true
    FROM moves JOIN tracked t ON t.id = vehicle_id AND event_time BETWEEN since AND since + INTERVAL 30 DAYS
)
SELECT date_trunc('hour', event_time) AS hour_start,
    count(*) FILTER (vehicle_type = 'car') AS car,
    count(*) FILTER (vehicle_type = 'motorbike') AS motorbike,
    count(*) FILTER (vehicle_type = 'truck') AS truck,
    count(*) FILTER (alerted) AS alerts
FROM findings
GROUP BY 1
