WITH advancing AS (
    SELECT * FROM movements
    QUALIFY coalesce(event_time > max(event_time) OVER (
        PARTITION BY vehicle_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
), compared AS (
    SELECT *, lag(entering) OVER w AS was_entering, lag(parking_lot_id) OVER w AS previous_lot_id,
        lag(event_time) OVER w AS previous_time
    FROM advancing
    WINDOW w AS (PARTITION BY vehicle_id ORDER BY seq)
)
SELECT seq, vehicle_id, parking_lot_id, event_time,
    CASE WHEN entering AND was_entering THEN 'double_entry'
        WHEN NOT entering AND NOT was_entering THEN 'double_exit'
        WHEN NOT entering AND was_entering AND parking_lot_id <> previous_lot_id THEN 'wrong_lot' END AS violation,
    previous_lot_id, previous_time
FROM compared
WHERE violation IS NOT NULL
