SELECT src AS from_lot_id, dst AS to_lot_id, count(*) AS trips, count(DISTINCT vehicle_id) AS distinct_vehicles,
    count(*) / sum(count(*)) OVER (PARTITION BY src) AS share
FROM lot_trips
GROUP BY 1, 2
