-- Relative change from the previous present hour, every point of every metric.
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
), lagged AS (
  SELECT attack_type, time_hour, value,
         lag(value) OVER (PARTITION BY attack_type ORDER BY time_hour) AS prev_count
  FROM points
)
SELECT attack_type, time_hour, prev_count, value AS real_count,
       CASE WHEN prev_count <> 0 THEN CAST(value - prev_count AS DOUBLE) / prev_count END AS growth
FROM lagged WHERE prev_count IS NOT NULL
