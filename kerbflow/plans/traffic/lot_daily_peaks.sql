-- A peak is first reached at an entry or at a midnight.
WITH instants AS (
    SELECT parking_lot_id, entered_at AS instant FROM closed_stays
    UNION
    SELECT parking_lot_id, unnest(generate_series(date_trunc('day', entered_at), left_at, INTERVAL 1 DAY))
    FROM closed_stays
), levels AS (
    SELECT i.parking_lot_id, instant, count(*) AS inside
    FROM instants i JOIN closed_stays s
        ON s.parking_lot_id = i.parking_lot_id AND s.entered_at <= instant AND instant < s.left_at
    GROUP BY 1, 2
)
SELECT parking_lot_id, instant::DATE AS stay_date, inside AS peak, instant AS peak_at,
    (SELECT count(*) FROM parking_spaces p WHERE p.parking_lot_id = l.parking_lot_id) AS spaces
FROM levels l
QUALIFY row_number() OVER (PARTITION BY parking_lot_id, instant::DATE ORDER BY inside DESC, instant) = 1
