-- Title, type and score level of the first hit of each saved reply, all or nothing.
WITH r AS (
  SELECT resp_id, CASE WHEN json_valid(response) THEN response END AS j FROM search_responses
), h AS (
  SELECT resp_id,
         json_extract_string(j, '$.hits.hits[0]._source.title') AS title,
         json_extract_string(j, '$.hits.hits[0]._source.vul_type') AS vul_type,
         json_extract_string(j, '$.hits.hits[0]._source.score_level') AS score_level
  FROM r
)
SELECT resp_id,
       CASE WHEN title IS NOT NULL AND vul_type IS NOT NULL AND score_level IS NOT NULL THEN title END AS title,
       CASE WHEN title IS NOT NULL AND vul_type IS NOT NULL AND score_level IS NOT NULL THEN vul_type END AS vul_type,
       CASE WHEN title IS NOT NULL AND vul_type IS NOT NULL AND score_level IS NOT NULL THEN score_level END AS score_level
FROM h
