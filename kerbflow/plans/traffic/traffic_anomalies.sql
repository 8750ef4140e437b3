WITH period AS (
    SELECT generate_series(date_trunc('day', min(logged_at)),
        date_trunc('day', max(logged_at)) + INTERVAL 23 HOUR, INTERVAL 1 HOUR) AS hours
    FROM lot_entries
), grid AS (
    SELECT parking_lot_id, unnest((SELECT hours FROM period)) AS hour_start
    FROM (SELECT DISTINCT parking_lot_id FROM lot_entries)
), counted AS (
    SELECT g.parking_lot_id, hour_start, count(e.id) AS entries
    FROM grid g LEFT JOIN lot_entries e
        ON e.parking_lot_id = g.parking_lot_id AND date_trunc('hour', e.logged_at) = hour_start
    GROUP BY 1, 2
), compared AS (
    SELECT *, (sum(entries) OVER w - entries)::DOUBLE / nullif(count(*) OVER w - 1, 0) AS expected
    FROM counted
    WINDOW w AS (PARTITION BY parking_lot_id, isodow(hour_start), hour(hour_start))
)
SELECT *, (entries - expected) / sqrt(expected + 1) AS score FROM compared WHERE abs(score) >= 4
