-- Network alerts per hour and source country.
WITH a AS (
SELECT '0' AS id,
       json_extract_string(j, '$.attack_time') AS attack_time,
       json_extract_string(j, '$.dst_ip') AS dst_ip,
       json_extract_string(j, '$.src_ip') AS src_ip,
       'mal_operation' AS attack_type,
       json_extract_string(j, '$.src_country_code') AS src_country_code,
       json_extract_string(j, '$.src_country') AS src_country,
       json_extract_string(j, '$.src_city') AS src_city,
       json_extract_string(j, '$.dst_country_code') AS dst_country_code,
       json_extract_string(j, '$.dst_country') AS dst_country,
       json_extract_string(j, '$.dst_city') AS dst_city,
       TRY_CAST(json_extract_string(j, '$.src_latitude') AS DOUBLE) AS src_latitude,
       TRY_CAST(json_extract_string(j, '$.src_longitude') AS DOUBLE) AS src_longitude,
       TRY_CAST(json_extract_string(j, '$.dst_latitude') AS DOUBLE) AS dst_latitude,
       TRY_CAST(json_extract_string(j, '$.dst_longitude') AS DOUBLE) AS dst_longitude,
       json_extract_string(j, '$.end_time') AS end_time,
       json_extract_string(j, '$.asset_id') AS asset_id,
       json_extract_string(j, '$.asset_name') AS asset_name,
       json_extract_string(j, '$.alert_level') AS alert_level
FROM (SELECT CASE WHEN json_valid(value) THEN (CASE WHEN json_type(value) = 'OBJECT' THEN value END) END AS j FROM topic_messages WHERE topic = 'netstdsonline') WHERE j IS NOT NULL
)
SELECT substr(attack_time, 1, 13) || ':00:00' AS time_hour, src_country, count(*) AS alerts
FROM a WHERE regexp_full_match(attack_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(attack_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
GROUP BY 1, 2
