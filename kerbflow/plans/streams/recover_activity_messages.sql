WITH holders AS (
    SELECT license_plate, max(id) AS holder FROM vehicles GROUP BY 1 HAVING count(*) = 1
), lost AS (
    SELECT *, list_transform([body ->> '$.timestamp', body ->> '$.created_at'], lambda text:
        CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{6}') AND text NOT LIKE '0000%'
            THEN try_strptime(text, '%Y-%m-%d %H:%M:%S.%f') END) AS written
    FROM activities
    WHERE vehicle_id IS NULL OR logged_at IS NULL OR ms < 100000000000
), mended AS (
    SELECT seq, activity_log_id, activity_type,
        coalesce(vehicle_id, CASE WHEN regexp_full_match(body ->> '$.vehicle_id', '[0-9]{1,18}')
            THEN (body ->> '$.vehicle_id')::BIGINT END, holder) AS vehicle_id,
        coalesce(CASE WHEN ms BETWEEN 0 AND 99999999999 THEN make_timestamp(ms * 1000000) END,
            logged_at, written[1], written[2]) AS event_time,
        parking_lot_id
    FROM lost LEFT JOIN holders ON license_plate = (body ->> '$.license_plate')
)
SELECT *, activity_type IS NOT NULL AND vehicle_id IS NOT NULL AND event_time IS NOT NULL
    AND parking_lot_id IS NOT NULL AS recovered
FROM mended
