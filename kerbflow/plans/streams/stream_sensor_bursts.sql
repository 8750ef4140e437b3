WITH marked AS (
    SELECT *,
        coalesce(created_at > lag(created_at) OVER (PARTITION BY sensor_id ORDER BY created_at, seq)
            + INTERVAL 60 SECOND, true) AS starts
    FROM readings
    WHERE sensor_id IS NOT NULL AND created_at IS NOT NULL
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY sensor_id ORDER BY created_at, seq) AS burst FROM marked
)
SELECT sensor_id, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS messages,
    count(*) FILTER (state = 'in') AS in_messages, count(*) FILTER (state = 'out') AS out_messages
FROM numbered
GROUP BY sensor_id, burst
HAVING count(*) >= 10
