WITH ranked AS (
    SELECT parking_lot_id, vehicle_type, dwell_seconds,
        count(*) OVER (PARTITION BY parking_lot_id, vehicle_type ORDER BY dwell_seconds) AS reached,
        count(*) OVER (PARTITION BY parking_lot_id, vehicle_type) AS total
    FROM closed_stays s LEFT JOIN vehicles v ON v.id = s.vehicle_id
)
SELECT parking_lot_id, vehicle_type, count(*) AS stays, avg(dwell_seconds) AS mean_seconds,
    min(dwell_seconds) FILTER (100 * reached >= 50 * total) AS median_seconds,
    min(dwell_seconds) FILTER (100 * reached >= 95 * total) AS p95_seconds,
    max(dwell_seconds) AS max_seconds
FROM ranked
GROUP BY 1, 2
