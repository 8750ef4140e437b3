SELECT vehicle_id, parking_lot_id, event_time AS entered_at, license_plate, is_tracked
FROM movements m LEFT JOIN vehicles v ON v.id = m.vehicle_id
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY event_time DESC, seq DESC) = 1 AND entering
