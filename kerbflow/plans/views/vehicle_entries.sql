SELECT * FROM gate_rows WHERE activity_type = 'in'
