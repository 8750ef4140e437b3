WITH sizes AS (
    SELECT parking_space_id, count(DISTINCT sensor_id) AS sensor_count FROM space_readings GROUP BY 1
    HAVING sensor_count > 1
), held AS (
    SELECT parking_space_id, state, created_at AS since,
        lead(created_at, 1, TIMESTAMP 'infinity') OVER (PARTITION BY sensor_id ORDER BY created_at, seq) AS until
    FROM space_readings SEMI JOIN sizes USING (parking_space_id)
), instants AS (
    SELECT i.parking_space_id, instant, count(DISTINCT state) > 1 AS conflict
    FROM (SELECT DISTINCT parking_space_id, since AS instant FROM held) i
    JOIN held h ON h.parking_space_id = i.parking_space_id AND h.since <= instant AND instant < h.until
    GROUP BY 1, 2
), steps AS (
    SELECT *, epoch_us(lead(instant) OVER w) - epoch_us(instant) AS micros,
        sum((NOT conflict)::INT) OVER w AS stretch
    FROM instants
    WINDOW w AS (PARTITION BY parking_space_id ORDER BY instant)
), stretches AS (
    SELECT parking_space_id, sum(micros) AS micros FROM steps WHERE conflict GROUP BY parking_space_id, stretch
    HAVING sum(micros) > 60000000
)
SELECT parking_space_id, sensor_count, count(micros) AS conflicts,
    (coalesce(sum(micros), 0) // 1000000)::BIGINT AS conflict_seconds
FROM sizes LEFT JOIN stretches USING (parking_space_id)
GROUP BY 1, 2
