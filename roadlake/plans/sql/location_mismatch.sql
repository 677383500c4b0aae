WITH v AS (SELECT deviceId, "timestamp", arg_min(location, id) AS loc FROM vehicle_readings WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2), c AS (SELECT deviceId, "timestamp", arg_min(location, id) AS loc FROM camera_snapshots WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2), w AS (SELECT deviceId, "timestamp", arg_min(location, id) AS loc FROM weather_readings WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2), e AS (SELECT deviceId, "timestamp", arg_min(location, id) AS loc FROM incident_reports WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2),
u AS (SELECT * FROM v UNION ALL SELECT * FROM c UNION ALL SELECT * FROM w UNION ALL SELECT * FROM e),
p AS (SELECT deviceId, "timestamp", loc[1] AS lat, loc[2] AS lon FROM u WHERE len(loc) >= 2),
a AS (SELECT deviceId, "timestamp", count(*) AS n, count(DISTINCT (lat, lon)) AS positions,
        greatest(max(lat) - min(lat), max(lon) - min(lon)) AS max_diff_deg FROM p GROUP BY 1, 2)
SELECT deviceId, "timestamp", CAST(positions AS INTEGER) AS positions, max_diff_deg FROM a WHERE n >= 2 AND positions > 1
