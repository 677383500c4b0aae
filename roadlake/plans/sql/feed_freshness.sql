WITH m AS (SELECT topic, "partition", "offset", "timestamp" AS broker_ts, try(decode(value)) AS raw FROM feed_messages),
o AS (SELECT *, CASE WHEN try(json_type(raw)) = 'OBJECT' AND try(json_type(raw, '$.timestamp')) = 'VARCHAR'
                     THEN json_extract_string(raw, '$.timestamp') END AS ts_text FROM m),
d AS (SELECT *, CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                     THEN try_cast(CASE WHEN regexp_matches(ts_text, '(Z|[+-]\d{2}:\d{2})$') THEN ts_text ELSE ts_text || 'Z' END
                                   AS TIMESTAMPTZ) END AS event_ts FROM o)
SELECT topic, "partition", max("offset") AS max_offset, max(broker_ts) AS max_broker_time, max(event_ts) AS max_event_time,
  (epoch_us(max(broker_ts)) - epoch_us(max(event_ts))) / 1e6 AS freshness_seconds
FROM d GROUP BY topic, "partition"
