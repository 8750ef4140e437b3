SELECT id, license_plate, vehicle_type, is_tracked, owner_id, coalesce(updated_at, created_at) AS changed_at, seq
FROM vehicle_changes
WHERE id IS NOT NULL AND changed_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY seq DESC) = 1
