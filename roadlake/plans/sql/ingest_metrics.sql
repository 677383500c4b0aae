WITH m AS (SELECT *, try(decode(value)) AS raw FROM feed_messages),
o AS (SELECT *, CASE WHEN try(json_type(raw)) = 'OBJECT' THEN raw END AS obj FROM m),
d AS (SELECT topic, "partition", "offset", "timestamp" AS broker_ts, key, value, raw, obj IS NOT NULL AS is_obj,
  CASE try(json_type(obj, '$."id"')) WHEN 'VARCHAR' THEN json_extract_string(obj, '$."id"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(obj, '$."id"') AS VARCHAR) END AS "id",
  CASE try(json_type(obj, '$."deviceId"')) WHEN 'VARCHAR' THEN json_extract_string(obj, '$."deviceId"') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(obj, '$."deviceId"') AS VARCHAR) END AS "deviceId",
  CASE WHEN try(json_type(obj, '$."timestamp"')) = 'VARCHAR' AND regexp_full_match(json_extract_string(obj, '$."timestamp"'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(json_extract_string(obj, '$."timestamp"'), '(Z|[+-]\d{2}:\d{2})$') THEN json_extract_string(obj, '$."timestamp"') ELSE json_extract_string(obj, '$."timestamp"') || 'Z' END AS TIMESTAMPTZ) END AS "timestamp"
  FROM o)
, w AS (SELECT *, max("timestamp") OVER (PARTITION BY topic ORDER BY broker_ts, "partition", "offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before FROM d),
l AS (SELECT *, (epoch_us(max_before) - epoch_us("timestamp")) / 1e6 AS lag_seconds FROM w)
, c AS (SELECT topic, sum(n - 1) AS redelivered FROM (SELECT topic, key, value, count(*) AS n FROM feed_messages
                                WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY ALL) GROUP BY topic)
SELECT l.topic, count(*) AS messages, count(DISTINCT key) AS distinct_keys, coalesce(any_value(c.redelivered), 0) AS redelivered,
  count(*) FILTER (WHERE NOT is_obj) AS undecodable,
  count(*) FILTER (WHERE is_obj AND (id IS NULL OR deviceId IS NULL OR "timestamp" IS NULL)) AS missing_core,
  count(*) FILTER (WHERE lag_seconds > 120) AS late, min("timestamp") AS min_event_time, max("timestamp") AS max_event_time
FROM l LEFT JOIN c USING (topic) GROUP BY l.topic
