WITH visits AS (
    SELECT DISTINCT parking_lot_id, vehicle_id, date_trunc('week', logged_at)::DATE AS week,
        min(week) OVER (PARTITION BY parking_lot_id, vehicle_id) AS cohort_week
    FROM vehicle_entries
), grid AS (
    SELECT parking_lot_id, cohort_week, count(DISTINCT vehicle_id) AS cohort_size,
        unnest(generate_series(0, ((SELECT max(week) FROM visits) - cohort_week) // 7))::INT AS weeks_later
    FROM visits
    GROUP BY 1, 2
)
SELECT g.parking_lot_id, g.cohort_week, weeks_later, cohort_size, count(v.vehicle_id) AS returned,
    returned / cohort_size AS retention
FROM grid g LEFT JOIN visits v ON v.parking_lot_id = g.parking_lot_id AND v.cohort_week = g.cohort_week
    AND v.week = g.cohort_week + 7 * weeks_later
GROUP BY 1, 2, 3, 4
