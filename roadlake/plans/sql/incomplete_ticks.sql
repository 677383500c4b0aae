WITH v AS (SELECT DISTINCT deviceId, "timestamp" FROM vehicle_readings WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL), g AS (SELECT DISTINCT deviceId, "timestamp" FROM gps_readings WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL), c AS (SELECT DISTINCT deviceId, "timestamp" FROM camera_snapshots WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL),
w AS (SELECT DISTINCT deviceId, "timestamp" FROM weather_readings WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL), e AS (SELECT DISTINCT deviceId, "timestamp" FROM incident_reports WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL),
u AS (SELECT *, 'vehicle' AS f FROM v UNION ALL SELECT *, 'gps' FROM g UNION ALL SELECT *, 'traffic' FROM c
      UNION ALL SELECT *, 'weather' FROM w UNION ALL SELECT *, 'emergency' FROM e),
a AS (SELECT deviceId, "timestamp", list(f) AS fs FROM u GROUP BY 1, 2)
SELECT deviceId, "timestamp", CAST(len(fs) AS INTEGER) AS feeds_present,
  array_to_string(list_filter(['vehicle', 'gps', 'traffic', 'weather', 'emergency'], lambda x: NOT list_contains(fs, x)), ',') AS missing
FROM a WHERE len(fs) < 5
