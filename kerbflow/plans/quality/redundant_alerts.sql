SELECT vehicle_id, count(*) AS alerts,
    count(DISTINCT seq) FILTER (still_tracked) AS needed,
    count(*) FILTER (still_tracked) - needed AS repeated,
    count(*) FILTER (NOT still_tracked) AS after_untracking
FROM (
    SELECT *, first_value(is_tracked) OVER latest_first IS TRUE AS still_tracked
    FROM version_matches
    WINDOW latest_first AS (PARTITION BY seq ORDER BY updated_at DESC, version_seq DESC))
WHERE is_tracked
GROUP BY vehicle_id
HAVING alerts > needed
