SELECT r.*, s.parking_space_id FROM readings r JOIN sensors s ON s.id = r.sensor_id WHERE s.is_active
