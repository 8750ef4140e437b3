SELECT id, nullif(translate(license_plate, 'abcdefghijklmnopqrstuvwxyz -', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS plate
FROM vehicles
