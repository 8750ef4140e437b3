SELECT seq, activity_log_id, vehicle_id, license_plate, parking_lot_id, event_time, activity_type, owner_id
FROM version_matches
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY updated_at DESC, version_seq DESC) = 1 AND is_tracked
