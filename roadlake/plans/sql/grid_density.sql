WITH v AS (SELECT DISTINCT ON (id) * FROM vehicle_readings WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT CAST(floor(location[1] * 100.0) AS BIGINT) AS lat_cell, CAST(floor(location[2] * 100.0) AS BIGINT) AS lon_cell,
       count(DISTINCT id) AS readings, count(DISTINCT deviceId) AS devices
FROM v WHERE len(location) >= 2 GROUP BY 1, 2
