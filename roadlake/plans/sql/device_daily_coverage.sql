WITH u AS (SELECT DISTINCT deviceId, "timestamp", 'vehicle' AS f FROM vehicle_readings WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL
           UNION ALL SELECT DISTINCT deviceId, "timestamp", 'gps' FROM gps_readings WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL
           UNION ALL SELECT DISTINCT deviceId, "timestamp", 'traffic' FROM camera_snapshots WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL
           UNION ALL SELECT DISTINCT deviceId, "timestamp", 'weather' FROM weather_readings WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL
           UNION ALL SELECT DISTINCT deviceId, "timestamp", 'emergency' FROM incident_reports WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL),
t AS (SELECT deviceId, "timestamp", list(f) AS fs FROM u GROUP BY 1, 2)
SELECT deviceId, CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS ticks,
  count(*) FILTER (WHERE list_contains(fs, 'vehicle')) / count(*) AS vehicle_share,
  count(*) FILTER (WHERE list_contains(fs, 'gps')) / count(*) AS gps_share,
  count(*) FILTER (WHERE list_contains(fs, 'traffic')) / count(*) AS traffic_share,
  count(*) FILTER (WHERE list_contains(fs, 'weather')) / count(*) AS weather_share,
  count(*) FILTER (WHERE list_contains(fs, 'emergency')) / count(*) AS emergency_share
FROM t GROUP BY 1, 2
