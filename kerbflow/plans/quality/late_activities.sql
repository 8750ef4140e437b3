SELECT *, date_diff('second', event_time, high_mark) AS seconds_behind
FROM (
    SELECT seq, activity_log_id, parking_lot_id, event_time,
        max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
    FROM activities
    WHERE event_time IS NOT NULL)
WHERE seconds_behind > 60
