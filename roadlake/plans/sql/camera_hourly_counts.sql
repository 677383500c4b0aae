WITH c AS (SELECT DISTINCT ON (id) * FROM camera_snapshots WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT cameraId, timezone('UTC', date_trunc('hour', timezone('UTC', "timestamp"))) AS hour, count(DISTINCT id) AS passages, count(DISTINCT deviceId) AS vehicles
FROM c WHERE cameraId IS NOT NULL GROUP BY 1, 2
