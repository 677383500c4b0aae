WITH v AS (SELECT deviceId, "timestamp", arg_min(speed, id) AS speed FROM vehicle_readings WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2), g AS (SELECT deviceId, "timestamp", arg_min(speed, id) AS speed FROM gps_readings WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2),
d AS (SELECT v.deviceId, abs(g.speed - v.speed) AS d FROM v JOIN g USING (deviceId, "timestamp") WHERE v.speed IS NOT NULL AND g.speed IS NOT NULL)
SELECT deviceId, count(*) AS ticks, avg(d) AS mean_abs_diff, max(d) AS max_abs_diff FROM d GROUP BY deviceId
