-- netstds JSON records whose ip is blocklisted.
SELECT kafka_partition, kafka_offset, value
FROM (SELECT *, CASE WHEN json_valid(value) THEN (CASE WHEN json_type(value) = 'OBJECT' THEN value END) END AS j FROM topic_messages WHERE topic = 'netstds') m
WHERE j IS NOT NULL
  AND EXISTS (SELECT 1 FROM ip_blocklist b WHERE b.ip = json_extract_string(m.j, '$.ip'))
