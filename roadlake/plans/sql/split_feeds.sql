SELECT 'vehicle' AS feed, obs_id, md5('vehicle:' || CAST(obs_id AS VARCHAR)) AS id, deviceId, "timestamp", latitude, longitude, speed, CAST(NULL AS VARCHAR) AS vehicleType FROM observations
UNION ALL SELECT 'gps', obs_id, md5('gps:' || CAST(obs_id AS VARCHAR)), deviceId, "timestamp", NULL, NULL, gpsSpeed, coalesce(vehicleType, 'private') FROM observations
UNION ALL SELECT 'traffic', obs_id, md5('traffic:' || CAST(obs_id AS VARCHAR)), deviceId, "timestamp", latitude, longitude, NULL, NULL FROM observations
UNION ALL SELECT 'weather', obs_id, md5('weather:' || CAST(obs_id AS VARCHAR)), deviceId, "timestamp", latitude, longitude, NULL, NULL FROM observations
UNION ALL SELECT 'emergency', obs_id, md5('emergency:' || CAST(obs_id AS VARCHAR)), deviceId, "timestamp", latitude, longitude, NULL, NULL FROM observations
