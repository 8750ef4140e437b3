SELECT a.id AS activity_log_id, a.vehicle_id, v.license_plate, a.parking_lot_id,
    date_trunc('second', a.logged_at) AS event_time, a.activity_type, v.owner_id
FROM gate_log a JOIN registry v ON v.id = a.vehicle_id
WHERE v.is_tracked
    AND event_time BETWEEN date_trunc('second', v.updated_at) AND date_trunc('second', v.updated_at) + INTERVAL 30 DAY
