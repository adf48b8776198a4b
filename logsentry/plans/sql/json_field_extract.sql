-- The url field of every weburl message as text.
SELECT kafka_partition, kafka_offset, json_extract_string(CASE WHEN json_valid(value) THEN (CASE WHEN json_type(value) = 'OBJECT' THEN value END) END, '$.url') AS url
FROM topic_messages WHERE topic = 'weburl'
