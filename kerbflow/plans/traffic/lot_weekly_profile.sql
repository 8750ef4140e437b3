WITH dates AS (
    SELECT unnest(generate_series(date_trunc('day', min(logged_at)), max(logged_at), INTERVAL 1 DAY)) AS day
    FROM lot_entries
), slots AS (
    SELECT parking_lot_id, total, (slot // 24 + 1)::INT AS iso_weekday, (slot % 24)::INT AS hour_of_day
    FROM (SELECT parking_lot_id, count(*) AS total, unnest(range(168)) AS slot FROM lot_entries GROUP BY 1)
), counted AS (
    SELECT s.*, count(e.id) AS entries
    FROM slots s LEFT JOIN lot_entries e ON e.parking_lot_id = s.parking_lot_id
        AND isodow(e.logged_at) = s.iso_weekday AND hour(e.logged_at) = s.hour_of_day
    GROUP BY ALL
)
SELECT parking_lot_id, iso_weekday, hour_of_day, entries,
    entries / nullif((SELECT count(*) FROM dates WHERE isodow(day) = iso_weekday), 0) AS mean_entries,
    entries / total AS share
FROM counted
