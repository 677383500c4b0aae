SELECT x.id AS id, deviceId, x."timestamp" AS "timestamp", x.location AS location, x.speed AS speed, x.make AS make,
  x.model AS model, x.year AS year, x.fuelType AS fuelType
FROM (SELECT deviceId, arg_max(struct_pack(id := id, "timestamp" := "timestamp", location := location, speed := speed, make := make,
                                           model := model, year := year, fuelType := fuelType), struct_pack(t := "timestamp", i := id)) AS x
      FROM vehicle_readings WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY deviceId)
