SELECT id, CASE WHEN len(location) >= 1 THEN location[1] END AS latitude, CASE WHEN len(location) >= 2 THEN location[2] END AS longitude,
  CASE WHEN len(location) >= 2 AND location[1] IS NOT NULL AND location[2] IS NOT NULL THEN [location[1], location[2]] END AS location
FROM vehicle_readings
