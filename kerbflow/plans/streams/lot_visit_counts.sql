SELECT parking_lot_id, count(*) AS visit_count, 'parking_lot:' || parking_lot_id AS hash_key
FROM activities
WHERE parking_lot_id IS NOT NULL
GROUP BY 1
