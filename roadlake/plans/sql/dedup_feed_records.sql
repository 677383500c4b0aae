SELECT DISTINCT ON (id) * FROM vehicle_readings WHERE id IS NOT NULL
