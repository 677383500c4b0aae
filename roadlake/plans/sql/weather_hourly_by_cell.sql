WITH w AS (SELECT DISTINCT ON (id) * FROM weather_readings WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT CAST(floor(location[1] * 10.0) AS BIGINT) AS lat_cell, CAST(floor(location[2] * 10.0) AS BIGINT) AS lon_cell,
       timezone('UTC', date_trunc('hour', timezone('UTC', "timestamp"))) AS hour, count(DISTINCT id) AS readings, avg(temperature) AS avg_temperature,
       avg(airQualityIndex) AS avg_air_quality, max(windSpeed) AS max_wind_speed, sum(precipitation) AS total_precipitation
FROM w WHERE len(location) >= 2 GROUP BY 1, 2, 3
