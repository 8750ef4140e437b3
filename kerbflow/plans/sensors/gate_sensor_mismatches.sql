SELECT r.seq, r.vehicle_id, r.parking_space_id, r.parking_lot_id, r.created_at,
    CASE WHEN g.id IS NULL THEN 'never_entered' WHEN g.activity_type <> 'in' THEN 'already_left'
        WHEN g.parking_lot_id <> r.parking_lot_id THEN 'other_lot' END AS finding,
    g.id AS activity_log_id
FROM lot_readings r LEFT JOIN gate_rows g ON g.vehicle_id = r.vehicle_id AND g.logged_at <= r.created_at
WHERE r.state = 'in' AND r.vehicle_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY r.seq ORDER BY g.logged_at DESC, g.id DESC) = 1 AND finding IS NOT NULL
