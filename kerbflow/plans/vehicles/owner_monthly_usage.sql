SELECT owner_id, date_trunc('month', left_at)::DATE AS month_start, count(*) AS stays,
    sum(dwell_seconds)::BIGINT AS parked_seconds,
    count(DISTINCT vehicle_id) AS distinct_vehicles, count(DISTINCT parking_lot_id) AS distinct_lots
FROM (
    SELECT s.*, v.owner_id
    FROM closed_stays s LEFT JOIN versions v ON v.id = s.vehicle_id AND v.changed_at <= s.entered_at
    QUALIFY row_number() OVER (PARTITION BY s.entry_id ORDER BY v.changed_at DESC) = 1)
GROUP BY 1, 2
