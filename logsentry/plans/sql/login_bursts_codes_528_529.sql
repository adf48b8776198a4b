-- Bursts among logon records with result code in ('528', '529'), with the group size.
SELECT '0' AS id, collecttime AS attack_time, destip AS dst_ip, srcip AS src_ip,
       'forcebreak' AS attack_type,
       srccountrycode AS src_country_code, srccountry AS src_country, srccity AS src_city,
       destcountrycode AS dst_country_code, destcountry AS dst_country, destcity AS dst_city,
       srclatitude AS src_latitude, srclongitude AS src_longitude,
       destlatitude AS dst_latitude, destlongitude AS dst_longitude,
       collecttime AS end_time, '0' AS asset_id, 'name' AS asset_name, '0' AS alert_level,
       count(*) AS login_count
FROM login_events
WHERE loginresult IN ('528', '529')
GROUP BY loginresult, collecttime, destip, srcip, srccountrycode, srccountry, srccity,
         destcountrycode, destcountry, destcity, srclatitude, srclongitude,
         destlatitude, destlongitude, collectequpip
HAVING count(*) >= 3
