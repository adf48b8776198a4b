-- Per topic and top-level JSON key: messages carrying it and the JSON kinds seen.
WITH k AS (
  SELECT topic, j, unnest(json_keys(j)) AS field
  FROM (SELECT topic, CASE WHEN json_valid(value) THEN (CASE WHEN json_type(value) = 'OBJECT' THEN value END) END AS j FROM topic_messages) WHERE j IS NOT NULL
), t AS (
  SELECT topic, field,
         CASE json_type(j, '$."' || field || '"')
              WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
              WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
              WHEN 'NULL' THEN 'null' ELSE 'number' END AS kind
  FROM k
)
SELECT topic, field, count(*) AS messages, list_sort(list_distinct(list(kind))) AS typed_as
FROM t GROUP BY topic, field
