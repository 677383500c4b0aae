WITH w AS (SELECT DISTINCT ON (id) * FROM weather_readings WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL),
c AS (SELECT id, CAST(timezone('UTC', "timestamp") AS DATE) AS day, CASE lower(trim(weatherCondition)) WHEN 'sunny' THEN 'Sunny' WHEN 'cloudy' THEN 'Cloudy' WHEN 'rain' THEN 'Rain' WHEN 'snow' THEN 'Snow' ELSE trim(weatherCondition) END AS weatherCondition FROM w),
per AS (SELECT day, weatherCondition, count(DISTINCT id) AS readings FROM c WHERE weatherCondition IS NOT NULL GROUP BY 1, 2)
SELECT day, weatherCondition, readings, readings / sum(readings) OVER (PARTITION BY day) AS share FROM per
