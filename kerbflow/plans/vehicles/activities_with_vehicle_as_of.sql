SELECT a.id, a.vehicle_id, a.logged_at, v.changed_at, v.license_plate, v.vehicle_type, v.is_tracked, v.owner_id
FROM gate_log a LEFT JOIN versions v ON v.id = a.vehicle_id AND v.changed_at <= a.logged_at
QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY v.changed_at DESC) = 1
