WITH marked AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY parking_space_id ORDER BY created_at, seq) AS starts
    FROM space_readings
), numbered AS (
    SELECT *, (sum(starts::INT) OVER (PARTITION BY parking_space_id ORDER BY created_at, seq))::BIGINT AS period_number
    FROM marked
)
SELECT parking_space_id, period_number, state, min(created_at) AS started_at,
    lead(min(created_at)) OVER (PARTITION BY parking_space_id ORDER BY period_number) AS ended_at,
    count(*) AS readings,
    first(vehicle_id ORDER BY created_at, seq) FILTER (vehicle_id IS NOT NULL) AS vehicle_id
FROM numbered
GROUP BY 1, 2, 3
