-- Per topic: rows, distinct (partition, offset) pairs and values that are not JSON objects.
SELECT topic, count(*) AS messages,
       count(DISTINCT (kafka_partition, kafka_offset)) AS distinct_messages,
       count(*) FILTER (WHERE (CASE WHEN json_valid(value) THEN (CASE WHEN json_type(value) = 'OBJECT' THEN value END) END) IS NULL) AS bad_messages
FROM topic_messages GROUP BY topic
