WITH gaps AS (
    SELECT id + 1 AS first_id, lead(id) OVER (ORDER BY id) - 1 AS last_id
    FROM (SELECT DISTINCT activity_log_id::HUGEINT AS id FROM activities WHERE activity_log_id IS NOT NULL)
)
SELECT first_id::BIGINT AS first_id, last_id::BIGINT AS last_id, count(l.id) AS missed_rows
FROM gaps LEFT JOIN activity_logs l ON l.id BETWEEN first_id AND last_id
WHERE first_id <= last_id
GROUP BY 1, 2
