WITH r AS (SELECT DISTINCT ON (id) * FROM incident_reports WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL AND location[1] IS NOT NULL
           AND location[2] IS NOT NULL AND incidentId IS NOT NULL AND lower(trim(type)) <> 'none'),
i AS (SELECT DISTINCT ON (incidentId) incidentId, "timestamp" AS began, radians(location[1]) AS a, radians(location[2]) AS o FROM r ORDER BY incidentId, "timestamp", id),
v AS (SELECT DISTINCT ON (id) "timestamp" AS t, speed, radians(location[1]) AS a, radians(location[2]) AS o FROM vehicle_readings
      WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL AND location[1] IS NOT NULL AND location[2] IS NOT NULL AND speed >= 0),
near AS (SELECT incidentId, t < began AS earlier, speed FROM i JOIN v ON t BETWEEN began - INTERVAL 30 MINUTE AND began + INTERVAL 30 MINUTE
         AND 2 * 6371.0 * asin(least(1, sqrt(sin((v.a - i.a) / 2) ** 2 + cos(i.a) * cos(v.a) * sin((v.o - i.o) / 2) ** 2))) <= 5)
SELECT i.incidentId, i.began AS reported_at, count(*) FILTER (WHERE earlier) AS readings_before, avg(speed) FILTER (WHERE earlier) AS speed_before,
  count(*) FILTER (WHERE NOT earlier) AS readings_after, avg(speed) FILTER (WHERE NOT earlier) AS speed_after
FROM i LEFT JOIN near USING (incidentId) GROUP BY 1, 2
