SELECT vehicle_id, lag(parking_lot_id) OVER (PARTITION BY vehicle_id ORDER BY logged_at, id) AS src,
    parking_lot_id AS dst
FROM vehicle_entries
QUALIFY src <> dst
