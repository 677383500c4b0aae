WITH l AS (SELECT topic, decode(key) AS key, count(*) AS n, min("partition") AS p FROM feed_messages WHERE key IS NOT NULL GROUP BY 1, 2)
SELECT s.topic, s.key, coalesce(l.n, 0) > 0 AS delivered, coalesce(l.n, 0) AS copies, l.p AS "partition"
FROM send_log s LEFT JOIN l ON l.topic = s.topic AND l.key = s.key
