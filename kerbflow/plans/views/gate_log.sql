SELECT id, activity_type, vehicle_id, make_timestamp(epoch_us(logged_at)) AS logged_at, parking_lot_id
FROM activity_logs
