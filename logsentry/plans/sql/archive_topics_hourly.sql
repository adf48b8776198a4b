-- Every message with the UTC calendar parts of its broker time.
SELECT topic, kafka_partition, kafka_offset, msg_key, value, msg_time,
       CAST(year(msg_time AT TIME ZONE 'UTC') AS INTEGER) AS year,
       CAST(month(msg_time AT TIME ZONE 'UTC') AS INTEGER) AS month,
       CAST(day(msg_time AT TIME ZONE 'UTC') AS INTEGER) AS day,
       CAST(hour(msg_time AT TIME ZONE 'UTC') AS INTEGER) AS hour
FROM topic_messages
