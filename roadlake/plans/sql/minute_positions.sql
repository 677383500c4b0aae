WITH v AS (SELECT DISTINCT ON (id) * FROM vehicle_readings WHERE deviceId IS NOT NULL AND location[1] IS NOT NULL AND location[2] IS NOT NULL AND "timestamp" IS NOT NULL),
r AS (SELECT DISTINCT ON (deviceId, "timestamp") deviceId, epoch_us("timestamp") AS t, location[1] AS lat, location[2] AS lon
      FROM v ORDER BY deviceId, "timestamp", id),
n AS (SELECT *, lead(t) OVER w AS t2, lead(lat) OVER w AS lat2, lead(lon) OVER w AS lon2 FROM r WINDOW w AS (PARTITION BY deviceId ORDER BY t)),
own AS (SELECT deviceId, t AS m, lat, lon FROM r WHERE t % 60000000 = 0),
gap AS (SELECT *, unnest(range((t // 60000000 + 1) * 60000000, t2, 60000000)) AS m FROM n WHERE t2 - t <= 120000000)
SELECT deviceId, make_timestamp(m) AS "minute", lat AS latitude, lon AS longitude FROM own
UNION ALL
SELECT deviceId, make_timestamp(m), lat + (lat2 - lat) * ((m - t) / (t2 - t)), lon + (lon2 - lon) * ((m - t) / (t2 - t)) FROM gap
