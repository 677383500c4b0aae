WITH r AS (SELECT DISTINCT ON (id) id, deviceId, "timestamp" AS t, floor(location[1] * 10)::BIGINT AS lat, floor(location[2] * 10)::BIGINT AS lon
  FROM vehicle_readings WHERE id IS NOT NULL AND deviceId IS NOT NULL AND "timestamp" IS NOT NULL AND location[1] IS NOT NULL AND location[2] IS NOT NULL),
g AS (SELECT *, coalesce(epoch_us(t) - epoch_us(lag(t) OVER w) > 600000000, true)::INT AS opens FROM r WINDOW w AS (PARTITION BY deviceId ORDER BY t, id)),
s AS (SELECT *, sum(opens) OVER (PARTITION BY deviceId ORDER BY t, id ROWS UNBOUNDED PRECEDING) AS trip FROM g),
trips AS (SELECT deviceId, first(lat ORDER BY t, id) AS a, first(lon ORDER BY t, id) AS b, last(lat ORDER BY t, id) AS c, last(lon ORDER BY t, id) AS d,
  (epoch_us(max(t)) - epoch_us(min(t))) / 6e7 AS minutes FROM s GROUP BY deviceId, trip HAVING count(*) > 1)
SELECT a AS from_lat_cell, b AS from_lon_cell, c AS to_lat_cell, d AS to_lon_cell, count(*) AS trips, count(DISTINCT deviceId) AS vehicles, avg(minutes) AS mean_minutes
FROM trips GROUP BY a, b, c, d
