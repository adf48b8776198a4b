-- Every comma-separated token of every document line (trailing empty tokens dropped).
WITH l AS (
  SELECT doc_id, CAST(i AS INTEGER) AS line_no, ls[i] AS line FROM (
    SELECT doc_id, ls, generate_subscripts(ls, 1) AS i FROM (
      SELECT doc_id,
             CASE WHEN len(p) > 1 AND p[len(p)] = '' THEN p[1:len(p) - 1] ELSE p END AS ls
      FROM (SELECT doc_id, string_split_regex(text, '\r\n|\r|\n') AS p FROM documents WHERE text IS NOT NULL)
    )
  )
), t AS (
  SELECT doc_id, line_no, CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, '(,)+$', '') = '' THEN []
               ELSE string_split(regexp_replace(line, '(,)+$', ''), ',') END AS ts FROM l
)
SELECT doc_id, line_no, CAST(j AS INTEGER) AS token_no, ts[j] AS token FROM (
  SELECT doc_id, line_no, ts, generate_subscripts(ts, 1) AS j FROM t
)
