-- Per asset: best vulnerability, suspicious connections and blocklisted ones among them.
WITH v AS (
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
), c AS (
  SELECT asset_id, count(*) AS connections,
         count(*) FILTER (WHERE dst_ip IN (SELECT ip FROM ip_blocklist)) AS blocklisted
  FROM connections GROUP BY asset_id
)
SELECT a.asset_id, a.asset_name, v.title, v.score_level,
       coalesce(c.connections, 0) AS connections, coalesce(c.blocklisted, 0) AS blocklisted
FROM host_assets a JOIN v ON a.asset_id = v.asset_id LEFT JOIN c ON a.asset_id = c.asset_id
