WITH lot_hours AS (
    SELECT parking_lot_id,
        unnest(generate_series(date_trunc('hour', min(entered_at)), max(left_at), INTERVAL 1 HOUR)) AS hour_start
    FROM closed_stays
    GROUP BY 1
)
SELECT h.parking_lot_id, hour_start,
    count(*) FILTER (entered_at < hour_start AND left_at >= hour_start) AS inside,
    count(*) FILTER (date_trunc('hour', entered_at) = hour_start) AS arrivals,
    count(*) FILTER (date_trunc('hour', left_at) = hour_start) AS departures
FROM lot_hours h
LEFT JOIN closed_stays s ON s.parking_lot_id = h.parking_lot_id
    AND s.entered_at < hour_start + INTERVAL 1 HOUR AND s.left_at >= hour_start
GROUP BY 1, 2
