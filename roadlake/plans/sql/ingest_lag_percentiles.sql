WITH m AS (SELECT topic, "partition", "offset", "timestamp" AS broker_ts, try(decode(value)) AS raw FROM feed_messages),
o AS (SELECT *, CASE WHEN try(json_type(raw)) = 'OBJECT' AND try(json_type(raw, '$.timestamp')) = 'VARCHAR'
                     THEN json_extract_string(raw, '$.timestamp') END AS ts_text FROM m),
d AS (SELECT *, CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                     THEN try_cast(CASE WHEN regexp_matches(ts_text, '(Z|[+-]\d{2}:\d{2})$') THEN ts_text ELSE ts_text || 'Z' END
                                   AS TIMESTAMPTZ) END AS event_ts FROM o)
, l AS (SELECT topic, (epoch_us(broker_ts) - epoch_us(event_ts)) / 1e6 AS lag FROM d WHERE event_ts IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY lag) AS rn, count(*) OVER (PARTITION BY topic) AS n FROM l)
SELECT topic, count(*) AS messages, min(lag) FILTER (WHERE rn >= 0.5 * n) AS p50, min(lag) FILTER (WHERE rn >= 0.9 * n) AS p90,
  min(lag) FILTER (WHERE rn >= 0.99 * n) AS p99
FROM r GROUP BY topic
