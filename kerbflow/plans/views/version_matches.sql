SELECT a.seq, a.activity_log_id, a.vehicle_id, a.parking_lot_id, a.activity_type, a.event_time,
    v.seq AS version_seq, date_trunc('second', v.updated_at) AS updated_at,
    v.license_plate, v.is_tracked, v.owner_id
FROM activities a
LEFT JOIN vehicle_changes v ON v.id = a.vehicle_id
    AND epoch_us(a.event_time) - epoch_us(date_trunc('second', v.updated_at)) BETWEEN 0 AND 2592000000000
WHERE a.event_time IS NOT NULL
