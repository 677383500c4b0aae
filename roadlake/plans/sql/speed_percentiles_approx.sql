WITH v AS (SELECT DISTINCT ON (id) * FROM vehicle_readings WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL AND speed IS NOT NULL),
r AS (SELECT deviceId, speed, row_number() OVER (PARTITION BY deviceId ORDER BY speed) AS rn, count(*) OVER (PARTITION BY deviceId) AS n FROM v)
SELECT deviceId, count(*) AS readings, min(speed) FILTER (WHERE rn >= 0.5 * n) AS p50, min(speed) FILTER (WHERE rn >= 0.95 * n) AS p95
FROM r GROUP BY deviceId
