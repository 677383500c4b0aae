WITH c AS (SELECT DISTINCT ON (id) * FROM camera_snapshots WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL AND cameraId IS NOT NULL),
p AS (SELECT deviceId, cameraId, "timestamp", lag(cameraId) OVER w AS before, (epoch_us("timestamp") - epoch_us(lag("timestamp") OVER w)) / 1e6 AS s
      FROM c WINDOW w AS (PARTITION BY deviceId ORDER BY "timestamp", cameraId))
SELECT cameraId, count(*) AS dwells, count(DISTINCT deviceId) AS vehicles, avg(s) AS mean_seconds, median(s) AS median_seconds, max(s) AS max_seconds
FROM p WHERE before = cameraId GROUP BY cameraId
