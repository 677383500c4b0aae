SELECT topic, key, value, count(*) AS sent, count(*) AS landed FROM feed_messages GROUP BY topic, key, value
