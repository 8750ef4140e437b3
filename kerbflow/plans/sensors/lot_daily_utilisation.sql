WITH stretches AS (
    SELECT parking_lot_id, state, created_at AS since,
        lead(created_at) OVER (PARTITION BY parking_space_id ORDER BY created_at, seq) AS until
    FROM lot_readings
), pieces AS (
    SELECT parking_lot_id, state, day,
        epoch_us(least(until, day + INTERVAL 1 DAY)) - epoch_us(greatest(since, day)) AS micros
    FROM (SELECT *, unnest(generate_series(date_trunc('day', since), until, INTERVAL 1 DAY)) AS day FROM stretches)
)
SELECT parking_lot_id, day::DATE AS usage_date, sum(micros) / 1e6 AS known_seconds,
    coalesce(sum(micros) FILTER (state = 'in'), 0) / 1e6 AS occupied_seconds,
    occupied_seconds / known_seconds AS utilisation
FROM pieces
GROUP BY 1, 2
HAVING sum(micros) > 0
