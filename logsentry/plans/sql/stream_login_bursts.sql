-- Brute-force alerts per one-minute window of broker time among windowslogin JSON objects.
WITH p AS (
  SELECT msg_time,
         json_extract_string(j, '$.collecttime') AS collecttime,
         json_extract_string(j, '$.loginresult') AS loginresult,
         json_extract_string(j, '$.statuscode') AS statuscode,
         json_extract_string(j, '$.srcip') AS srcip,
         json_extract_string(j, '$.destip') AS destip,
         json_extract_string(j, '$.srccountrycode') AS srccountrycode,
         json_extract_string(j, '$.srccountry') AS srccountry,
         json_extract_string(j, '$.srccity') AS srccity,
         json_extract_string(j, '$.destcountrycode') AS destcountrycode,
         json_extract_string(j, '$.destcountry') AS destcountry,
         json_extract_string(j, '$.destcity') AS destcity,
         TRY_CAST(json_extract_string(j, '$.srclatitude') AS DOUBLE) AS srclatitude,
         TRY_CAST(json_extract_string(j, '$.srclongitude') AS DOUBLE) AS srclongitude,
         TRY_CAST(json_extract_string(j, '$.destlatitude') AS DOUBLE) AS destlatitude,
         TRY_CAST(json_extract_string(j, '$.destlongitude') AS DOUBLE) AS destlongitude,
         json_extract_string(j, '$.collectequpip') AS collectequpip
  FROM (SELECT msg_time, CASE WHEN json_valid(value) THEN (CASE WHEN json_type(value) = 'OBJECT' THEN value END) END AS j FROM topic_messages WHERE topic = 'windowslogin') WHERE j IS NOT NULL
)
SELECT '0' AS id, collecttime AS attack_time, destip AS dst_ip, srcip AS src_ip,
       'forcebreak' AS attack_type,
       srccountrycode AS src_country_code, srccountry AS src_country, srccity AS src_city,
       destcountrycode AS dst_country_code, destcountry AS dst_country, destcity AS dst_city,
       srclatitude AS src_latitude, srclongitude AS src_longitude,
       destlatitude AS dst_latitude, destlongitude AS dst_longitude,
       collecttime AS end_time, '0' AS asset_id, 'name' AS asset_name, '0' AS alert_level,
       time_bucket(INTERVAL 1 MINUTE, msg_time) AS batch_start
FROM p
GROUP BY time_bucket(INTERVAL 1 MINUTE, msg_time), loginresult, collecttime, destip, srcip, srccountrycode, srccountry, srccity,
         destcountrycode, destcountry, destcity, srclatitude, srclongitude,
         destlatitude, destlongitude, collectequpip
HAVING count(*) >= 3
