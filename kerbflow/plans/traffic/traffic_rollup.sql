SELECT
    CASE grouping(parking_lot_id, activity_date, vehicle_type)
        WHEN 0 THEN 'lot_day_type' WHEN 1 THEN 'lot_day' WHEN 3 THEN 'lot' WHEN 5 THEN 'day'
        ELSE 'total' END AS grain,
    parking_lot_id, activity_date, vehicle_type, count(*) AS movements,
    count(*) FILTER (activity_type = 'in') AS entries,
    count(*) FILTER (activity_type IN ('out', 'exit')) AS exits,
    count(DISTINCT vehicle_id) AS distinct_vehicles
FROM (
    SELECT a.*, logged_at::DATE AS activity_date, vehicle_type
    FROM gate_log a LEFT JOIN vehicles v ON v.id = a.vehicle_id)
GROUP BY GROUPING SETS (
    (parking_lot_id, activity_date, vehicle_type), (parking_lot_id, activity_date),
    (parking_lot_id), (activity_date), ())
HAVING count(*) > 0
