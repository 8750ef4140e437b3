SELECT seq, vehicle_id, parking_lot_id, event_time, activity_type = 'in' AS entering
FROM activities
WHERE vehicle_id IS NOT NULL AND parking_lot_id IS NOT NULL AND event_time IS NOT NULL
    AND activity_type IN ('in', 'out', 'exit')
