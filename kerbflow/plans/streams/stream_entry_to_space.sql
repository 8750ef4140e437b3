SELECT e.seq, e.vehicle_id, e.parking_lot_id, e.event_time AS entered_at, r.parking_space_id,
    (epoch_us(r.created_at) - epoch_us(e.event_time)) // 1000000 AS search_seconds
FROM movements e
LEFT JOIN (SELECT * FROM lot_readings WHERE state = 'in') r
    ON r.vehicle_id = e.vehicle_id AND r.parking_lot_id = e.parking_lot_id
    AND r.created_at BETWEEN e.event_time AND e.event_time + INTERVAL 15 MINUTE
WHERE e.entering
QUALIFY row_number() OVER (PARTITION BY e.seq ORDER BY r.created_at, r.seq) = 1
