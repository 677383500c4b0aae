WITH v AS (SELECT DISTINCT ON (id) * FROM vehicle_readings WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL),
o AS (SELECT deviceId, "timestamp" AS gap_end, lag("timestamp") OVER (PARTITION BY deviceId ORDER BY "timestamp", id) AS gap_start FROM v)
SELECT deviceId, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM o WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 > 120
