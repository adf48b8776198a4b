-- netstds JSON records whose ip is blocklisted, with their flow fields.
SELECT kafka_partition, kafka_offset,
       json_extract_string(j, '$.ip') AS ip,
       TRY_CAST(json_extract_string(j, '$.port') AS BIGINT) AS port,
       json_extract_string(j, '$.proto') AS proto,
       TRY_CAST(json_extract_string(j, '$.bytes') AS BIGINT) AS bytes,
       json_extract_string(j, '$.time') AS time
FROM (SELECT *, CASE WHEN json_valid(value) THEN (CASE WHEN json_type(value) = 'OBJECT' THEN value END) END AS j
      FROM topic_messages WHERE topic = 'netstds') m
WHERE j IS NOT NULL
  AND EXISTS (SELECT 1 FROM ip_blocklist b WHERE b.ip = json_extract_string(m.j, '$.ip'))
