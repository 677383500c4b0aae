-- Decoding rules stated independently in DuckDB: a payload that is not one JSON
-- object gives an all-NULL row; names match exactly; a field of the wrong JSON
-- type is NULL; non-string values in text fields keep their JSON text; event
-- times must be ISO-8601 date-time text and are read as UTC without an offset.
WITH m AS (SELECT *, try(decode(value)) AS raw FROM feed_messages),
o AS (SELECT *, CASE WHEN try(json_type(raw)) = 'OBJECT' THEN raw END AS obj FROM m)
SELECT topic, "partition", "offset",
  CASE try(json_type(obj, '$."id"')) WHEN 'VARCHAR' THEN json_extract_string(obj, '$."id"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(obj, '$."id"') AS VARCHAR) END AS "id",
  CASE try(json_type(obj, '$."deviceId"')) WHEN 'VARCHAR' THEN json_extract_string(obj, '$."deviceId"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(obj, '$."deviceId"') AS VARCHAR) END AS "deviceId",
  CASE WHEN try(json_type(obj, '$."timestamp"')) = 'VARCHAR' AND regexp_full_match(json_extract_string(obj, '$."timestamp"'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(json_extract_string(obj, '$."timestamp"'), '(Z|[+-]\d{2}:\d{2})$') THEN json_extract_string(obj, '$."timestamp"') ELSE json_extract_string(obj, '$."timestamp"') || 'Z' END AS TIMESTAMPTZ) END AS "timestamp",
  raw
FROM o
