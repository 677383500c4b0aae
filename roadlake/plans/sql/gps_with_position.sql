WITH g AS (SELECT DISTINCT ON (id) * FROM gps_readings WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL), v AS (SELECT DISTINCT ON (id) * FROM vehicle_readings WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL),
vp AS (SELECT id, deviceId, "timestamp", location[1] AS lat, location[2] AS lon FROM v WHERE len(location) >= 2),
c AS (SELECT g.id, max(vp."timestamp") AS vt
      FROM g JOIN vp ON vp.deviceId = g.deviceId AND vp."timestamp" <= g."timestamp" GROUP BY g.id),
b AS (SELECT c.id, c.vt, arg_min(struct_pack(lat := vp.lat, lon := vp.lon), vp.id) AS x
      FROM c JOIN g ON g.id = c.id JOIN vp ON vp.deviceId = g.deviceId AND vp."timestamp" = c.vt GROUP BY c.id, c.vt)
SELECT g.id, g.deviceId, g."timestamp",
  CASE WHEN (epoch_us(g."timestamp") - epoch_us(b.vt)) / 1e6 <= 120 THEN b.x.lat END AS latitude,
  CASE WHEN (epoch_us(g."timestamp") - epoch_us(b.vt)) / 1e6 <= 120 THEN b.x.lon END AS longitude,
  CASE WHEN (epoch_us(g."timestamp") - epoch_us(b.vt)) / 1e6 <= 120 THEN (epoch_us(g."timestamp") - epoch_us(b.vt)) / 1e6 END AS position_age_seconds
FROM g LEFT JOIN b USING (id)
