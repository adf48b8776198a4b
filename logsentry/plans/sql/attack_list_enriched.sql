-- The attack list with the target's asset and vulnerability data and the source's blocklist status.
WITH alerts AS (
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
), levels AS (
-- Every asset's best-matching catalogue document (all query tokens held; fewest tokens, then lowest doc_id).
WITH q AS (
  SELECT asset_id, osname, osversion, list_distinct(list_filter(regexp_split_to_array(lower(coalesce(concat_ws(' ', osname, osversion), '')), '[^\p{L}\p{Nd}]+'), lambda t: t <> '')) AS qtoks
  FROM host_assets
), d AS (
  SELECT doc_id, title, vul_type, score_level, list_distinct(list_filter(regexp_split_to_array(lower(coalesce(product_type, '')), '[^\p{L}\p{Nd}]+'), lambda t: t <> '')) AS ptoks FROM vuln_catalog
), m AS (
  SELECT q.asset_id, d.doc_id, len(d.ptoks) AS ntok, d.title, d.vul_type, d.score_level,
         row_number() OVER (PARTITION BY q.asset_id ORDER BY len(d.ptoks), d.doc_id) AS rn
  FROM q JOIN d ON len(q.qtoks) > 0 AND list_has_all(d.ptoks, q.qtoks)
)
SELECT q.asset_id, q.osname, q.osversion,
       CASE WHEN m.title IS NOT NULL AND m.vul_type IS NOT NULL AND m.score_level IS NOT NULL THEN m.title END AS title,
       CASE WHEN m.title IS NOT NULL AND m.vul_type IS NOT NULL AND m.score_level IS NOT NULL THEN m.vul_type END AS vul_type,
       CASE WHEN m.title IS NOT NULL AND m.vul_type IS NOT NULL AND m.score_level IS NOT NULL THEN m.score_level END AS score_level
FROM q LEFT JOIN m ON q.asset_id = m.asset_id AND m.rn = 1
), targets AS (
SELECT h.*, l.score_level FROM host_assets h JOIN levels l ON h.asset_id = l.asset_id
WHERE h.ip IS NOT NULL QUALIFY row_number() OVER (PARTITION BY h.ip ORDER BY h.asset_id) = 1
)
SELECT a.* REPLACE (
         CASE WHEN t.ip IS NOT NULL AND coalesce(a.asset_id, '0') = '0' THEN CAST(t.asset_id AS VARCHAR) ELSE a.asset_id END AS asset_id,
         CASE WHEN t.ip IS NOT NULL AND coalesce(a.asset_id, '0') = '0' THEN t.asset_name ELSE a.asset_name END AS asset_name),
       t.department, t.score_level,
       coalesce(a.src_ip IN (SELECT ip FROM ip_blocklist WHERE ip IS NOT NULL), false) AS source_blocklisted
FROM alerts a LEFT JOIN targets t ON a.dst_ip = t.ip
