WITH v AS (SELECT DISTINCT ON (id) * FROM vehicle_readings WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL),
r AS (SELECT id, deviceId, "timestamp", trim(make) AS make, trim(model) AS model, year, trim(fuelType) AS fuelType FROM v
      WHERE make IS NOT NULL AND model IS NOT NULL AND year IS NOT NULL AND fuelType IS NOT NULL),
p AS (SELECT *, lag(struct_pack(a := make, b := model, c := year, d := fuelType)) OVER (PARTITION BY deviceId ORDER BY "timestamp", id) AS prev FROM r),
s AS (SELECT * FROM p WHERE prev IS NULL OR prev <> struct_pack(a := make, b := model, c := year, d := fuelType)),
n AS (SELECT *, lead("timestamp") OVER (PARTITION BY deviceId ORDER BY "timestamp", id) AS nxt FROM s)
SELECT deviceId, make, model, year, fuelType, "timestamp" AS valid_from, nxt AS valid_to, nxt IS NULL AS is_current FROM n
