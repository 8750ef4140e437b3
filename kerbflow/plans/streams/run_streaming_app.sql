SELECT 'tracked_vehicles' AS topic, count(*) AS messages, count(DISTINCT activity_log_id) AS distinct_keys
FROM version_matches WHERE is_tracked
UNION ALL
SELECT 'parking_lot_vehicle', count(DISTINCT date_trunc('hour', event_time)),
    count(DISTINCT date_trunc('hour', event_time))
FROM activities a JOIN vehicles v ON v.id = a.vehicle_id
UNION ALL
SELECT 'parking_space_state_raw', count(*), count(DISTINCT parking_space_id) FROM active_readings
UNION ALL
SELECT 'parking_space_state', count(parking_space_id), count(DISTINCT parking_space_id) FROM active_readings
