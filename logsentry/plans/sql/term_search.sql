-- The ten documents holding every token of 'linux 7', fewest tokens first, then doc_id.
WITH d AS (SELECT doc_id, product_type, list_distinct(list_filter(regexp_split_to_array(lower(coalesce(product_type, '')), '[^\p{L}\p{Nd}]+'), lambda t: t <> '')) AS ptoks FROM vuln_catalog),
w AS (SELECT list_distinct(list_filter(regexp_split_to_array(lower(coalesce('linux 7', '')), '[^\p{L}\p{Nd}]+'), lambda t: t <> '')) AS wanted)
SELECT CAST(row_number() OVER (ORDER BY len(ptoks), doc_id) AS INTEGER) AS rank, doc_id, product_type
FROM d, w WHERE len(wanted) > 0 AND list_has_all(ptoks, wanted)
ORDER BY len(ptoks), doc_id LIMIT 10
