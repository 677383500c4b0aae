WITH e_m AS (SELECT *, try(decode(value)) AS raw FROM feed_messages WHERE topic = 'emergency_data'),
e_o AS (SELECT *, CASE WHEN try(json_type(raw)) = 'OBJECT' THEN raw END AS obj FROM e_m),
e AS (SELECT "partition", "offset", 
  CASE try(json_type(obj, '$."id"')) WHEN 'VARCHAR' THEN json_extract_string(obj, '$."id"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(obj, '$."id"') AS VARCHAR) END AS "id",
  CASE try(json_type(obj, '$."deviceId"')) WHEN 'VARCHAR' THEN json_extract_string(obj, '$."deviceId"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(obj, '$."deviceId"') AS VARCHAR) END AS "deviceId",
  CASE try(json_type(obj, '$."incidentId"')) WHEN 'VARCHAR' THEN json_extract_string(obj, '$."incidentId"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(obj, '$."incidentId"') AS VARCHAR) END AS "incidentId",
  CASE try(json_type(obj, '$."type"')) WHEN 'VARCHAR' THEN json_extract_string(obj, '$."type"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(obj, '$."type"') AS VARCHAR) END AS "type",
  CASE WHEN try(json_type(obj, '$."timestamp"')) = 'VARCHAR' AND regexp_full_match(json_extract_string(obj, '$."timestamp"'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(json_extract_string(obj, '$."timestamp"'), '(Z|[+-]\d{2}:\d{2})$') THEN json_extract_string(obj, '$."timestamp"') ELSE json_extract_string(obj, '$."timestamp"') || 'Z' END AS TIMESTAMPTZ) END AS "timestamp",
  CASE WHEN try(json_type(obj, '$."location"')) = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(obj, '$."location"[*]'), lambda x: json_type(x) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT', 'NULL'))), true) THEN list_transform(json_extract(obj, '$."location"[*]'), lambda x: try_cast(CAST(x AS VARCHAR) AS DOUBLE)) END AS "location",
  CASE try(json_type(obj, '$."status"')) WHEN 'VARCHAR' THEN json_extract_string(obj, '$."status"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(obj, '$."status"') AS VARCHAR) END AS "status",
  CASE try(json_type(obj, '$."description"')) WHEN 'VARCHAR' THEN json_extract_string(obj, '$."description"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(obj, '$."description"') AS VARCHAR) END AS "description"
  FROM e_o),
a AS (SELECT DISTINCT ON (id) * FROM e WHERE id IS NOT NULL AND type IS NOT NULL AND lower(trim(type)) <> 'none'
        AND status IS NOT NULL AND lower(trim(status)) = 'active')
SELECT id, incidentId, deviceId, "timestamp", location,
  CASE lower(trim(type)) WHEN 'accident' THEN 'Accident' WHEN 'fire' THEN 'Fire' WHEN 'medical' THEN 'Medical' ELSE trim(type) END AS type
FROM a
