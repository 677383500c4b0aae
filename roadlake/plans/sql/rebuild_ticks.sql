WITH v AS (SELECT deviceId, "timestamp", arg_min(x, id) AS x FROM (SELECT *, t AS x FROM vehicle_readings t WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL) GROUP BY 1, 2), g AS (SELECT deviceId, "timestamp", arg_min(x, id) AS x FROM (SELECT *, t AS x FROM gps_readings t WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL) GROUP BY 1, 2), c AS (SELECT deviceId, "timestamp", arg_min(x, id) AS x FROM (SELECT *, t AS x FROM camera_snapshots t WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL) GROUP BY 1, 2),
w AS (SELECT deviceId, "timestamp", arg_min(x, id) AS x FROM (SELECT *, t AS x FROM weather_readings t WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL) GROUP BY 1, 2), e AS (SELECT deviceId, "timestamp", arg_min(x, id) AS x FROM (SELECT *, t AS x FROM incident_reports t WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL) GROUP BY 1, 2),
k AS (SELECT deviceId, "timestamp" FROM v UNION SELECT deviceId, "timestamp" FROM g UNION SELECT deviceId, "timestamp" FROM c
      UNION SELECT deviceId, "timestamp" FROM w UNION SELECT deviceId, "timestamp" FROM e),
j AS (SELECT k.deviceId, k."timestamp", v.x AS v, g.x AS g, c.x AS c, w.x AS w, e.x AS e,
        coalesce(CASE WHEN len(v.x.location) >= 2 THEN v.x.location END, CASE WHEN len(c.x.location) >= 2 THEN c.x.location END,
                 CASE WHEN len(w.x.location) >= 2 THEN w.x.location END, CASE WHEN len(e.x.location) >= 2 THEN e.x.location END) AS loc
      FROM k LEFT JOIN v USING (deviceId, "timestamp") LEFT JOIN g USING (deviceId, "timestamp") LEFT JOIN c USING (deviceId, "timestamp")
      LEFT JOIN w USING (deviceId, "timestamp") LEFT JOIN e USING (deviceId, "timestamp"))
SELECT deviceId, "timestamp", v.id AS vehicle_id, g.id AS gps_id, c.id AS traffic_id, w.id AS weather_id, e.id AS emergency_id,
  loc[1] AS latitude, loc[2] AS longitude, v.speed AS speed, g.speed AS gpsSpeed, c.cameraId AS cameraId, w.temperature AS temperature,
  w.weatherCondition AS weatherCondition, e.type AS type, e.status AS status
FROM j
