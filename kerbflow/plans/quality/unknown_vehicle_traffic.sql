SELECT vehicle_id, count(*) AS movements, count(DISTINCT parking_lot_id) AS distinct_lots,
    min(logged_at) AS first_seen, max(logged_at) AS last_seen,
    vehicle_id IN (SELECT id FROM vehicle_changes WHERE id IS NOT NULL) AS was_registered
FROM gate_log
WHERE vehicle_id IS NOT NULL AND vehicle_id NOT IN (SELECT id FROM vehicles)
GROUP BY 1
