SELECT vehicle_id, license_plate, if(updated_at IS NULL, 'never_updated', 'expired') AS reason,
    count(*) AS missed, min(logged_at) AS first_missed, max(logged_at) AS last_missed
FROM gate_log a JOIN registry v ON v.id = a.vehicle_id
WHERE is_tracked AND logged_at IS NOT NULL AND (
    updated_at IS NULL OR date_trunc('second', logged_at) > date_trunc('second', updated_at) + INTERVAL 30 DAY)
GROUP BY 1, 2, 3
