-- The last two points of every hourly metric.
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
)
SELECT attack_type, CAST(pos AS INTEGER) AS pos, time_hour, value FROM (
  SELECT *, row_number() OVER (PARTITION BY attack_type ORDER BY time_hour DESC) AS pos FROM points
) WHERE pos <= 2
