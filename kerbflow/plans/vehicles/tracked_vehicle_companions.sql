SELECT t.vehicle_id AS tracked_vehicle_id, c.vehicle_id AS companion_id,
    count(DISTINCT t.logged_at::DATE) AS meeting_days, count(DISTINCT t.parking_lot_id) AS distinct_lots,
    max(t.logged_at) AS last_met
FROM vehicle_entries t
JOIN vehicles v ON v.id = t.vehicle_id AND v.is_tracked
JOIN vehicle_entries c ON c.parking_lot_id = t.parking_lot_id AND c.vehicle_id <> t.vehicle_id
    AND c.logged_at BETWEEN t.logged_at - INTERVAL 30 SECOND AND t.logged_at + INTERVAL 30 SECOND
GROUP BY 1, 2
HAVING meeting_days >= 2
