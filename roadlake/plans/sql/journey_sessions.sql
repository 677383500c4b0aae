WITH v_m AS (SELECT *, try(decode(value)) AS raw FROM feed_messages WHERE topic = 'vehicle_data'),
v_o AS (SELECT *, CASE WHEN try(json_type(raw)) = 'OBJECT' THEN raw END AS obj FROM v_m),
v AS (SELECT "partition", "offset", 
  CASE try(json_type(obj, '$."id"')) WHEN 'VARCHAR' THEN json_extract_string(obj, '$."id"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(obj, '$."id"') AS VARCHAR) END AS "id",
  CASE try(json_type(obj, '$."deviceId"')) WHEN 'VARCHAR' THEN json_extract_string(obj, '$."deviceId"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(obj, '$."deviceId"') AS VARCHAR) END AS "deviceId",
  CASE WHEN try(json_type(obj, '$."timestamp"')) = 'VARCHAR' AND regexp_full_match(json_extract_string(obj, '$."timestamp"'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(json_extract_string(obj, '$."timestamp"'), '(Z|[+-]\d{2}:\d{2})$') THEN json_extract_string(obj, '$."timestamp"') ELSE json_extract_string(obj, '$."timestamp"') || 'Z' END AS TIMESTAMPTZ) END AS "timestamp",
  CASE WHEN try(json_type(obj, '$."location"')) = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(obj, '$."location"[*]'), lambda x: json_type(x) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT', 'NULL'))), true) THEN list_transform(json_extract(obj, '$."location"[*]'), lambda x: try_cast(CAST(x AS VARCHAR) AS DOUBLE)) END AS "location",
  CASE WHEN try(json_type(obj, '$."speed"')) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN try_cast(CAST(json_extract(obj, '$."speed"') AS VARCHAR) AS DOUBLE) END AS "speed",
  CASE try(json_type(obj, '$."direction"')) WHEN 'VARCHAR' THEN json_extract_string(obj, '$."direction"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(obj, '$."direction"') AS VARCHAR) END AS "direction",
  CASE try(json_type(obj, '$."make"')) WHEN 'VARCHAR' THEN json_extract_string(obj, '$."make"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(obj, '$."make"') AS VARCHAR) END AS "make",
  CASE try(json_type(obj, '$."model"')) WHEN 'VARCHAR' THEN json_extract_string(obj, '$."model"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(obj, '$."model"') AS VARCHAR) END AS "model",
  CASE WHEN try(json_type(obj, '$."year"')) IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN try_cast(CAST(json_extract(obj, '$."year"') AS VARCHAR) AS INTEGER) END AS "year",
  CASE try(json_type(obj, '$."fuelType"')) WHEN 'VARCHAR' THEN json_extract_string(obj, '$."fuelType"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(obj, '$."fuelType"') AS VARCHAR) END AS "fuelType"
  FROM v_o),
vk AS (SELECT * FROM v WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL),
vd AS (SELECT * FROM (SELECT DISTINCT ON (id) * FROM vk WHERE id IS NOT NULL)
            UNION ALL SELECT * FROM vk WHERE id IS NULL)
, g AS (SELECT *, CASE WHEN lag("timestamp") OVER w IS NULL
                           OR epoch_us("timestamp") - epoch_us(lag("timestamp") OVER w) > 600000000 THEN 1 ELSE 0 END AS opens
           FROM vd WINDOW w AS (PARTITION BY deviceId ORDER BY "timestamp", id)),
s AS (SELECT *, sum(opens) OVER (PARTITION BY deviceId ORDER BY "timestamp", id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT deviceId, min("timestamp") AS session_start, max("timestamp") AS session_end, count(*) AS readings FROM s GROUP BY deviceId, sid
