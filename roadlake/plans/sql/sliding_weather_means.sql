WITH we_m AS (SELECT *, try(decode(value)) AS raw FROM feed_messages WHERE topic = 'weather_data'),
we_o AS (SELECT *, CASE WHEN try(json_type(raw)) = 'OBJECT' THEN raw END AS obj FROM we_m),
we AS (SELECT "partition", "offset", 
  CASE try(json_type(obj, '$."id"')) WHEN 'VARCHAR' THEN json_extract_string(obj, '$."id"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(obj, '$."id"') AS VARCHAR) END AS "id",
  CASE try(json_type(obj, '$."deviceId"')) WHEN 'VARCHAR' THEN json_extract_string(obj, '$."deviceId"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(obj, '$."deviceId"') AS VARCHAR) END AS "deviceId",
  CASE WHEN try(json_type(obj, '$."location"')) = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(obj, '$."location"[*]'), lambda x: json_type(x) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT', 'NULL'))), true) THEN list_transform(json_extract(obj, '$."location"[*]'), lambda x: try_cast(CAST(x AS VARCHAR) AS DOUBLE)) END AS "location",
  CASE WHEN try(json_type(obj, '$."timestamp"')) = 'VARCHAR' AND regexp_full_match(json_extract_string(obj, '$."timestamp"'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(json_extract_string(obj, '$."timestamp"'), '(Z|[+-]\d{2}:\d{2})$') THEN json_extract_string(obj, '$."timestamp"') ELSE json_extract_string(obj, '$."timestamp"') || 'Z' END AS TIMESTAMPTZ) END AS "timestamp",
  CASE WHEN try(json_type(obj, '$."temperature"')) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN try_cast(CAST(json_extract(obj, '$."temperature"') AS VARCHAR) AS DOUBLE) END AS "temperature",
  CASE try(json_type(obj, '$."weatherCondition"')) WHEN 'VARCHAR' THEN json_extract_string(obj, '$."weatherCondition"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(obj, '$."weatherCondition"') AS VARCHAR) END AS "weatherCondition",
  CASE WHEN try(json_type(obj, '$."precipitation"')) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN try_cast(CAST(json_extract(obj, '$."precipitation"') AS VARCHAR) AS DOUBLE) END AS "precipitation",
  CASE WHEN try(json_type(obj, '$."windSpeed"')) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN try_cast(CAST(json_extract(obj, '$."windSpeed"') AS VARCHAR) AS DOUBLE) END AS "windSpeed",
  CASE WHEN try(json_type(obj, '$."humidity"')) IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN try_cast(CAST(json_extract(obj, '$."humidity"') AS VARCHAR) AS INTEGER) END AS "humidity",
  CASE WHEN try(json_type(obj, '$."airQualityIndex"')) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN try_cast(CAST(json_extract(obj, '$."airQualityIndex"') AS VARCHAR) AS DOUBLE) END AS "airQualityIndex"
  FROM we_o),
wk AS (SELECT * FROM we WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL),
wd AS (SELECT * FROM (SELECT DISTINCT ON (id) * FROM wk WHERE id IS NOT NULL)
            UNION ALL SELECT * FROM wk WHERE id IS NULL)
, b AS (SELECT *, time_bucket(INTERVAL 5 MINUTE, timezone('UTC', "timestamp"), TIMESTAMP '1970-01-01') AS b0 FROM wd),
w AS (SELECT b.*, timezone('UTC', b0 - k * INTERVAL 5 MINUTE) AS window_start FROM b, (VALUES (0), (1), (2)) t(k))
SELECT deviceId, window_start, window_start + INTERVAL 15 MINUTE AS window_end, count(*) AS readings,
  avg(temperature) AS avg_temperature, avg(airQualityIndex) AS avg_air_quality
FROM w GROUP BY deviceId, window_start
