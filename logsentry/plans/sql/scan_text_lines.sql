-- Every line of every document, numbered from 1.
SELECT doc_id, CAST(i AS INTEGER) AS line_no, ls[i] AS line FROM (
    SELECT doc_id, ls, generate_subscripts(ls, 1) AS i FROM (
      SELECT doc_id,
             CASE WHEN len(p) > 1 AND p[len(p)] = '' THEN p[1:len(p) - 1] ELSE p END AS ls
      FROM (SELECT doc_id, string_split_regex(text, '\r\n|\r|\n') AS p FROM documents WHERE text IS NOT NULL)
    )
  )
