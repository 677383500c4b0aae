SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM feed_messages WHERE topic = 'weather_data'
