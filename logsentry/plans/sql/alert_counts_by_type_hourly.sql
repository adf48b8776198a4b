-- Alerts of all detectors per hour and attack type.
WITH a AS (
SELECT '0' AS id, collecttime AS attack_time, destip AS dst_ip, srcip AS src_ip,
       'forcebreak' AS attack_type,
       srccountrycode AS src_country_code, srccountry AS src_country, srccity AS src_city,
       destcountrycode AS dst_country_code, destcountry AS dst_country, destcity AS dst_city,
       srclatitude AS src_latitude, srclongitude AS src_longitude,
       destlatitude AS dst_latitude, destlongitude AS dst_longitude,
       collecttime AS end_time, '0' AS asset_id, 'name' AS asset_name, '0' AS alert_level
FROM login_events
GROUP BY loginresult, collecttime, destip, srcip, srccountrycode, srccountry, srccity,
         destcountrycode, destcountry, destcity, srclatitude, srclongitude,
         destlatitude, destlongitude, collectequpip
HAVING count(*) >= 3
UNION ALL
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
UNION ALL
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
)
SELECT substr(attack_time, 1, 13) || ':00:00' AS time_hour, attack_type, count(*) AS alerts
FROM a WHERE regexp_full_match(attack_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(attack_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
GROUP BY 1, 2
