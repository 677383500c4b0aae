WITH v AS (SELECT DISTINCT ON (id) * FROM vehicle_readings WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL),
per AS (SELECT deviceId, max(speed) AS max_speed FROM v WHERE speed IS NOT NULL GROUP BY deviceId),
first AS (SELECT p.deviceId, p.max_speed, min(v."timestamp") AS first_at FROM per p JOIN v ON v.deviceId = p.deviceId AND v.speed = p.max_speed GROUP BY 1, 2),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY max_speed DESC, CAST(deviceId AS BLOB)) AS INTEGER) AS rank, * FROM first)
SELECT rank, deviceId, max_speed, first_at FROM ranked WHERE rank <= 10
