-- Messages whose value is not a JSON object.
SELECT topic, kafka_partition, kafka_offset, msg_key, value, msg_time
FROM topic_messages
WHERE (CASE WHEN json_valid(value) THEN (CASE WHEN json_type(value) = 'OBJECT' THEN value END) END) IS NULL
