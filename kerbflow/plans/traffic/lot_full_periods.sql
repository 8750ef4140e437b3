WITH sizes AS (
    SELECT parking_lot_id, count(*) AS spaces FROM parking_spaces GROUP BY 1
), instants AS (
    SELECT parking_lot_id, entered_at AS instant FROM closed_stays
    UNION
    SELECT parking_lot_id, left_at FROM closed_stays
), levels AS (
    SELECT i.parking_lot_id, instant, count(s.entry_id) AS inside
    FROM instants i LEFT JOIN closed_stays s
        ON s.parking_lot_id = i.parking_lot_id AND s.entered_at <= instant AND instant < s.left_at
    GROUP BY 1, 2
), steps AS (
    SELECT *, lead(instant) OVER w AS until, sum((inside < spaces)::INT) OVER w AS stretch
    FROM levels JOIN sizes USING (parking_lot_id)
    WINDOW w AS (PARTITION BY parking_lot_id ORDER BY instant)
)
SELECT parking_lot_id, min(instant) AS full_from, max(until) AS full_until,
    (epoch_us(full_until) - epoch_us(full_from)) // 1000000 AS full_seconds, max(inside) AS peak, spaces
FROM steps
WHERE inside >= spaces
GROUP BY parking_lot_id, spaces, stretch
