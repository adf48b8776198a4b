-- URL alerts over every weburl record whose url matches a rule exactly.
SELECT '0' AS id,
       json_extract_string(j, '$.time') AS attack_time,
       json_extract_string(j, '$.dst_ip') AS dst_ip,
       json_extract_string(j, '$.src_ip') AS src_ip,
       r.label AS attack_type,
       CAST(NULL AS VARCHAR) AS src_country_code,
       CAST(NULL AS VARCHAR) AS src_country,
       CAST(NULL AS VARCHAR) AS src_city,
       CAST(NULL AS VARCHAR) AS dst_country_code,
       CAST(NULL AS VARCHAR) AS dst_country,
       CAST(NULL AS VARCHAR) AS dst_city,
       CAST(NULL AS DOUBLE) AS src_latitude,
       CAST(NULL AS DOUBLE) AS src_longitude,
       CAST(NULL AS DOUBLE) AS dst_latitude,
       CAST(NULL AS DOUBLE) AS dst_longitude,
       json_extract_string(j, '$.time') AS end_time,
       CAST(NULL AS VARCHAR) AS asset_id,
       CAST(NULL AS VARCHAR) AS asset_name,
       CAST(NULL AS VARCHAR) AS alert_level
FROM (SELECT CASE WHEN json_valid(value) THEN (CASE WHEN json_type(value) = 'OBJECT' THEN value END) END AS j FROM topic_messages WHERE topic = 'weburl') w
JOIN (SELECT url, arg_min(label, priority) AS label FROM url_rules GROUP BY url) r
  ON json_extract_string(w.j, '$.url') = r.url
WHERE w.j IS NOT NULL
