SELECT seq AS activity_seq, version_seq, activity_log_id, vehicle_id, event_time, updated_at,
    license_plate, is_tracked, owner_id
FROM version_matches
