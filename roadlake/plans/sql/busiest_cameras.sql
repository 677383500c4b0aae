WITH c AS (SELECT DISTINCT ON (id) * FROM camera_snapshots WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL),
per AS (SELECT cameraId, count(DISTINCT id) AS passages, count(DISTINCT deviceId) AS vehicles
        FROM c WHERE cameraId IS NOT NULL GROUP BY cameraId),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY passages DESC, CAST(cameraId AS BLOB)) AS INTEGER) AS rank, * FROM per)
SELECT rank, cameraId, passages, vehicles FROM ranked WHERE rank <= 10
