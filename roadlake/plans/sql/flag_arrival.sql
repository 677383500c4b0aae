SELECT id, deviceId, "timestamp", coalesce(CASE WHEN len(location) >= 2 THEN location[1] >= 52.4862 AND location[2] <= -1.8904 END, false) AS arrived FROM vehicle_readings
