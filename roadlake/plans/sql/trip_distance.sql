WITH v AS (SELECT DISTINCT ON (id) * FROM vehicle_readings WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL),
p AS (SELECT deviceId, id, "timestamp", location[1] AS lat, location[2] AS lon, CAST(timezone('UTC', "timestamp") AS DATE) AS day
      FROM v WHERE len(location) >= 2),
o AS (SELECT *, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon
      FROM p WINDOW w AS (PARTITION BY deviceId, day ORDER BY "timestamp", id)),
d AS (SELECT *, CASE WHEN plat IS NULL THEN NULL ELSE
        2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(lat - plat) / 2), 2) + cos(radians(plat)) * cos(radians(lat)) * pow(sin(radians(lon - plon) / 2), 2)))) END AS leg FROM o)
SELECT deviceId, day, count(*) AS readings, coalesce(sum(leg), 0.0) AS distance_km FROM d GROUP BY 1, 2
