-- Per day, the ten sources with the most alerts (ties by source IP).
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
), d AS (
  SELECT substr(attack_time, 1, 10) AS day, src_ip, count(*) AS alerts FROM a
  WHERE regexp_full_match(attack_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(attack_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
  GROUP BY 1, 2
)
SELECT day, rank, src_ip, alerts FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY alerts DESC, src_ip ASC) AS INTEGER) AS rank FROM d
) WHERE rank <= 10
