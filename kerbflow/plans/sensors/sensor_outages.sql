WITH points AS (
    SELECT sensor_id, arrived_at AS instant FROM active_readings
    UNION
    SELECT id, (SELECT min(arrived_at) FROM readings) FROM sensors WHERE is_active
    UNION
    SELECT id, (SELECT max(arrived_at) FROM readings) FROM sensors WHERE is_active
), stretches AS (
    SELECT sensor_id, lag(instant) OVER (PARTITION BY sensor_id ORDER BY instant) AS silent_from,
        instant AS silent_until
    FROM points
)
SELECT g.*, (epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS silent_seconds,
    NOT EXISTS (SELECT 1 FROM readings r WHERE r.sensor_id = g.sensor_id AND r.arrived_at >= silent_until) AS ongoing,
    s.parking_space_id
FROM stretches g JOIN sensors s ON s.id = g.sensor_id
WHERE silent_until > silent_from + INTERVAL 36 HOUR
