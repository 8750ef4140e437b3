WITH reported AS (
    SELECT parking_space_id AS id, arg_max(state, seq) AS state
    FROM active_readings
    WHERE state IS NOT NULL AND created_at IS NOT NULL
    GROUP BY 1
)
SELECT parking_lot_id, count(*) AS spaces,
    count(*) FILTER (coalesce(r.state, p.state) = 'in') AS occupied_spaces,
    count(*) FILTER (coalesce(r.state, p.state) = 'out') AS free_spaces,
    count(*) FILTER (coalesce(r.state, p.state, '') NOT IN ('in', 'out')) AS unclear_spaces
FROM parking_spaces p LEFT JOIN reported r USING (id)
WHERE parking_lot_id IS NOT NULL
GROUP BY 1
