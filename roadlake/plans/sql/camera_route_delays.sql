WITH c AS (SELECT DISTINCT ON (id) * FROM camera_snapshots WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL AND cameraId IS NOT NULL),
p AS (SELECT lag(cameraId) OVER w AS from_camera, cameraId AS to_camera, lag("timestamp") OVER w AS t,
             (epoch_us("timestamp") - epoch_us(lag("timestamp") OVER w)) / 1e6 AS s
      FROM c WINDOW w AS (PARTITION BY deviceId ORDER BY "timestamp", cameraId)),
trip AS (SELECT *, date_trunc('hour', t) AS "hour" FROM p WHERE from_camera <> to_camera AND s <= 600),
usual AS (SELECT from_camera, to_camera, median(s) AS usual_seconds FROM trip GROUP BY ALL),
h AS (SELECT from_camera, to_camera, "hour", count(*) AS trips, median(s) AS median_seconds FROM trip GROUP BY ALL)
SELECT *, median_seconds / nullif(usual_seconds, 0) AS delay_ratio FROM h JOIN usual USING (from_camera, to_camera)
