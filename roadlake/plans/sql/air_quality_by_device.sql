WITH w AS (SELECT DISTINCT ON (id) * FROM weather_readings WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT deviceId, CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(DISTINCT id) AS readings, avg(airQualityIndex) AS avg_aqi,
       max(airQualityIndex) AS max_aqi, count(*) FILTER (WHERE airQualityIndex > 100) AS over_100
FROM w GROUP BY 1, 2
