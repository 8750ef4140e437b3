WITH compared AS (
    SELECT u.seq, u.id, u.updated_at, p.id IS NOT NULL AS known,
        greatest(p.updated_at, max(u.updated_at) OVER (
            PARTITION BY u.id ORDER BY u.seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS newest
    FROM space_updates u LEFT JOIN stored_spaces p ON p.id = u.id
)
SELECT seq, id AS parking_space_id, if(known, 'stale', 'unknown_space') AS finding, updated_at,
    CASE WHEN known THEN newest END AS newest_before
FROM compared
WHERE NOT known OR updated_at < newest
