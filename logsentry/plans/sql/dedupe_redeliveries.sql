-- Each (topic, partition, offset) once; copies are equal in every column.
SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_key, value, msg_time
FROM topic_messages
