SELECT r.*, p.parking_lot_id
FROM space_readings r JOIN parking_spaces p ON p.id = r.parking_space_id
WHERE p.parking_lot_id IS NOT NULL
