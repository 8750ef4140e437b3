SELECT id AS entry_id, vehicle_id, parking_lot_id, logged_at AS entered_at,
    CASE WHEN next_id IS NULL THEN 'open'
        WHEN next_type <> 'in' AND next_lot = parking_lot_id THEN 'closed'
        ELSE 'broken' END AS status,
    CASE WHEN status = 'closed' THEN next_id END AS exit_id,
    CASE WHEN status = 'closed' THEN next_time END AS left_at,
    (epoch_us(left_at) - epoch_us(entered_at)) // 1000000 AS dwell_seconds
FROM (
    SELECT *, lead(id) OVER w AS next_id, lead(activity_type) OVER w AS next_type,
        lead(parking_lot_id) OVER w AS next_lot, lead(logged_at) OVER w AS next_time
    FROM gate_rows
    WINDOW w AS (PARTITION BY vehicle_id ORDER BY logged_at, id))
WHERE activity_type = 'in'
