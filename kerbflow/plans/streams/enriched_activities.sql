SELECT seq, activity_log_id, vehicle_id, license_plate, parking_lot_id, vehicle_type, event_time,
    activity_type, owner_id, is_tracked
FROM activities a JOIN vehicles v ON v.id = a.vehicle_id
