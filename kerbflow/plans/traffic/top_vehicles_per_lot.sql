SELECT parking_lot_id,
    (row_number() OVER (PARTITION BY parking_lot_id ORDER BY visit_days DESC, entries DESC, vehicle_id))::INT AS place,
    vehicle_id, license_plate, owner_id, visit_days, entries
FROM (
    SELECT parking_lot_id, vehicle_id, license_plate, owner_id,
        count(DISTINCT logged_at::DATE) AS visit_days, count(*) AS entries
    FROM lot_entries e JOIN vehicles v ON v.id = e.vehicle_id
    GROUP BY ALL)
QUALIFY place <= 10
