-- The first 20 alerts in a fixed order, with their position.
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
)
SELECT *, CAST(row_number() OVER (ORDER BY attack_time ASC NULLS FIRST, src_ip ASC NULLS FIRST, dst_ip ASC NULLS FIRST, src_city ASC NULLS FIRST, dst_city ASC NULLS FIRST, id ASC NULLS FIRST, attack_type ASC NULLS FIRST, src_country_code ASC NULLS FIRST, src_country ASC NULLS FIRST, dst_country_code ASC NULLS FIRST, dst_country ASC NULLS FIRST, src_latitude ASC NULLS FIRST, src_longitude ASC NULLS FIRST, dst_latitude ASC NULLS FIRST, dst_longitude ASC NULLS FIRST, end_time ASC NULLS FIRST, asset_id ASC NULLS FIRST, asset_name ASC NULLS FIRST, alert_level ASC NULLS FIRST) AS INTEGER) AS rank
FROM a ORDER BY attack_time ASC NULLS FIRST, src_ip ASC NULLS FIRST, dst_ip ASC NULLS FIRST, src_city ASC NULLS FIRST, dst_city ASC NULLS FIRST, id ASC NULLS FIRST, attack_type ASC NULLS FIRST, src_country_code ASC NULLS FIRST, src_country ASC NULLS FIRST, dst_country_code ASC NULLS FIRST, dst_country ASC NULLS FIRST, src_latitude ASC NULLS FIRST, src_longitude ASC NULLS FIRST, dst_latitude ASC NULLS FIRST, dst_longitude ASC NULLS FIRST, end_time ASC NULLS FIRST, asset_id ASC NULLS FIRST, asset_name ASC NULLS FIRST, alert_level ASC NULLS FIRST LIMIT 20
