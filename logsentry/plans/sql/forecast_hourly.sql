-- Next-hour forecast of every attack metric from its last two points.
WITH points AS (
  SELECT attack_type, time_hour, CAST(sum(coalesce(value, 0)) AS BIGINT) AS value
  FROM (
    SELECT 'mal_operation' AS attack_type, time_hour, mal_operation AS value FROM hourly_metrics
    UNION ALL SELECT 'forcebreak' AS attack_type, time_hour, forcebreak AS value FROM hourly_metrics
    UNION ALL SELECT 'sql' AS attack_type, time_hour, sql AS value FROM hourly_metrics
    UNION ALL SELECT 'xss' AS attack_type, time_hour, xss AS value FROM hourly_metrics
    UNION ALL SELECT 'file' AS attack_type, time_hour, file AS value FROM hourly_metrics
    UNION ALL SELECT 'command' AS attack_type, time_hour, command AS value FROM hourly_metrics
  )
  GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY attack_type ORDER BY time_hour DESC) AS pos FROM points
), pairs AS (
  SELECT attack_type, max(time_hour) FILTER (WHERE pos = 1) AS time_hour,
         max(value) FILTER (WHERE pos = 1) AS cur, max(value) FILTER (WHERE pos = 2) AS prev
  FROM ranked WHERE pos <= 2 GROUP BY attack_type
), pred AS (
  SELECT *, CASE WHEN prev IS NULL THEN cur WHEN cur = 0 THEN 0 WHEN prev = 0 THEN NULL
                 ELSE CAST(trunc(CAST(cur AS DOUBLE) * (1.0 + (CAST(cur AS DOUBLE) - prev) / CAST(prev AS DOUBLE))) AS BIGINT) END AS p
  FROM pairs
)
SELECT CAST(p AS BIGINT) AS id, '0' AS business_sys, time_hour, attack_type,
       CAST(cur AS BIGINT) AS real_count, CAST(p AS BIGINT) AS predict_count
FROM pred
