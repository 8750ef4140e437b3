SELECT DISTINCT vehicle_id, parking_lot_id, event_time AS entered_at, event_time + INTERVAL 24 HOUR AS deadline
FROM movements e
WHERE entering
    AND e.event_time + INTERVAL 24 HOUR < (SELECT max(event_time) FROM movements)
    AND NOT EXISTS (
        SELECT 1 FROM movements m
        WHERE m.vehicle_id = e.vehicle_id
            AND m.event_time > e.event_time AND m.event_time <= e.event_time + INTERVAL 24 HOUR)
