SELECT parking_lot_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
    count(*) FILTER (activity_type = 'in') AS entries,
    count(*) FILTER (activity_type <> 'in') AS exits,
    entries - exits AS net_inflow
FROM (
    SELECT parking_lot_id, activity_type,
        time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM activities
    WHERE parking_lot_id IS NOT NULL AND event_time IS NOT NULL AND activity_type IN ('in', 'out', 'exit'))
GROUP BY 1, 2
