WITH v AS (SELECT DISTINCT ON (id) * FROM vehicle_readings WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL),
f AS (SELECT *, coalesce(CASE WHEN len(location) >= 2 THEN location[1] >= 52.4862 AND location[2] <= -1.8904 END, false) AS arrived FROM v),
o AS (SELECT *, max(CAST(arrived AS INT)) OVER (PARTITION BY deviceId ORDER BY "timestamp", id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS reached FROM f)
SELECT id, deviceId, "timestamp" FROM o WHERE reached = 0
