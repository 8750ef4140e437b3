SELECT parking_lot_id, logged_at::DATE AS activity_date, count(*) AS gate_rows,
    count(*) FILTER (finding = 'unusable') AS unusable,
    count(*) FILTER (finding = 'unread_plate') AS unread_plate,
    count(*) FILTER (finding = 'double_read') AS double_read,
    count(*) FILTER (finding = 'exit_without_entry') AS exit_without_entry,
    count(*) FILTER (finding = 'entry_without_exit') AS entry_without_exit,
    count(*) FILTER (finding IS NULL) / count(*) AS sound_share
FROM (
    SELECT g.parking_lot_id, g.logged_at,
        CASE WHEN r.id IS NULL THEN 'unusable'
            WHEN g.vehicle_id = 1 THEN 'unread_plate'
            WHEN facing.id IS NULL THEN NULL
            WHEN facing.parking_lot_id = g.parking_lot_id
                AND (facing.activity_type = 'in') <> (g.activity_type = 'in') THEN NULL
            WHEN facing.parking_lot_id = g.parking_lot_id
                AND abs(epoch_us(facing.logged_at) - epoch_us(g.logged_at)) <= 120000000 THEN 'double_read'
            WHEN g.activity_type = 'in' THEN 'entry_without_exit'
            ELSE 'exit_without_entry' END AS finding
    FROM gate_log g
    LEFT JOIN (
        SELECT id, if(activity_type = 'in', lead(id) OVER w, lag(id) OVER w) AS facing_id
        FROM gate_rows
        WINDOW w AS (PARTITION BY vehicle_id ORDER BY logged_at, id)) r ON r.id = g.id
    LEFT JOIN gate_log facing ON facing.id = r.facing_id)
GROUP BY ALL
