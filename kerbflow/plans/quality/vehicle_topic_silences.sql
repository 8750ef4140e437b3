WITH spans AS (
    SELECT arrived_at AS silent_from, lead(arrived_at) OVER (ORDER BY arrived_at) AS silent_until
    FROM (SELECT DISTINCT arrived_at FROM vehicle_changes WHERE updated_at IS NOT NULL)
)
SELECT silent_from, silent_until, count(*) AS waiting_activities
FROM spans JOIN activities a ON a.arrived_at >= silent_from AND a.arrived_at < coalesce(silent_until, 'infinity')
WHERE coalesce(silent_until, 'infinity') > silent_from + INTERVAL 1 HOUR
GROUP BY 1, 2
