WITH RECURSIVE candidates AS (
    SELECT a.*, row_number() OVER (PARTITION BY vehicle_id ORDER BY seq) AS place
    FROM activities a JOIN vehicles v ON v.id = a.vehicle_id
    WHERE v.is_tracked AND event_time IS NOT NULL
), sent AS (
    SELECT vehicle_id, place, event_time, 0::BIGINT AS suppressed_before FROM candidates WHERE place = 1
    UNION ALL
    SELECT c.vehicle_id, min(c.place), arg_min(c.event_time, c.place), min(c.place - s.place - 1)
    FROM sent s JOIN candidates c ON c.vehicle_id = s.vehicle_id
    WHERE c.place > s.place AND c.event_time >= s.event_time + INTERVAL 6 HOUR
    GROUP BY c.vehicle_id
)
SELECT c.seq, c.activity_log_id, c.vehicle_id, c.parking_lot_id, c.event_time, s.suppressed_before
FROM sent s JOIN candidates c USING (vehicle_id, place)
