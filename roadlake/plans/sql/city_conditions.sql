WITH o AS (SELECT topic, CASE WHEN try(json_type(try(decode(value)))) = 'OBJECT' THEN decode(value) END AS obj
  FROM feed_messages WHERE topic IN ('vehicle_data', 'weather_data', 'emergency_data')),
d AS (SELECT topic,
  CASE WHEN try(json_type(obj, '$."timestamp"')) = 'VARCHAR' AND regexp_full_match(json_extract_string(obj, '$."timestamp"'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(json_extract_string(obj, '$."timestamp"'), '(Z|[+-]\d{2}:\d{2})$') THEN json_extract_string(obj, '$."timestamp"') ELSE json_extract_string(obj, '$."timestamp"') || 'Z' END AS TIMESTAMPTZ) END AS "timestamp",
  CASE WHEN try(json_type(obj, '$."location"')) = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(obj, '$."location"[*]'), lambda x: json_type(x) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT', 'NULL'))), true) THEN list_transform(json_extract(obj, '$."location"[*]'), lambda x: try_cast(CAST(x AS VARCHAR) AS DOUBLE)) END AS "location",
  CASE try(json_type(obj, '$."id"')) WHEN 'VARCHAR' THEN json_extract_string(obj, '$."id"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(obj, '$."id"') AS VARCHAR) END AS "id",
  CASE try(json_type(obj, '$."deviceId"')) WHEN 'VARCHAR' THEN json_extract_string(obj, '$."deviceId"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(obj, '$."deviceId"') AS VARCHAR) END AS "deviceId",
  CASE try(json_type(obj, '$."type"')) WHEN 'VARCHAR' THEN json_extract_string(obj, '$."type"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(obj, '$."type"') AS VARCHAR) END AS "type",
  CASE try(json_type(obj, '$."incidentId"')) WHEN 'VARCHAR' THEN json_extract_string(obj, '$."incidentId"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(obj, '$."incidentId"') AS VARCHAR) END AS "incidentId",
  CASE WHEN try(json_type(obj, '$."speed"')) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN try_cast(CAST(json_extract(obj, '$."speed"') AS VARCHAR) AS DOUBLE) END AS "speed",
  CASE WHEN try(json_type(obj, '$."temperature"')) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN try_cast(CAST(json_extract(obj, '$."temperature"') AS VARCHAR) AS DOUBLE) END AS "temperature",
  CASE WHEN try(json_type(obj, '$."precipitation"')) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN try_cast(CAST(json_extract(obj, '$."precipitation"') AS VARCHAR) AS DOUBLE) END AS "precipitation"
  FROM o),
m AS (SELECT DISTINCT ON (topic, id) *, floor(location[1] * 10)::BIGINT AS lat_cell, floor(location[2] * 10)::BIGINT AS lon_cell, date_trunc('hour', "timestamp") AS hour
  FROM d WHERE id IS NOT NULL AND deviceId IS NOT NULL AND "timestamp" IS NOT NULL AND location[1] IS NOT NULL AND location[2] IS NOT NULL)
SELECT lat_cell, lon_cell, hour,
  count(DISTINCT deviceId) FILTER (topic = 'vehicle_data') AS vehicles,
  avg(speed) FILTER (topic = 'vehicle_data' AND speed >= 0) AS avg_speed,
  avg(temperature) FILTER (topic = 'weather_data') AS avg_temperature,
  avg(precipitation) FILTER (topic = 'weather_data') AS avg_precipitation,
  count(DISTINCT incidentId) FILTER (topic = 'emergency_data' AND lower(trim(type)) <> 'none') AS incidents
FROM m GROUP BY ALL
