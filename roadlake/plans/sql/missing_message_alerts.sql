WITH l AS (SELECT topic, try(decode(key)) AS key, min("timestamp") AS landed_at FROM feed_messages WHERE key IS NOT NULL GROUP BY ALL),
s AS (SELECT s.key, s.topic, sent_at, landed_at, sent_at + INTERVAL 2 MINUTE AS due FROM send_log s LEFT JOIN l USING (topic, key))
SELECT key, topic, sent_at, landed_at, CASE WHEN landed_at IS NULL THEN 'lost' ELSE 'late' END AS status FROM s
WHERE landed_at > due OR landed_at IS NULL AND due < (SELECT max("timestamp") FROM feed_messages)
