-- Each metric's forecasts after every hour, against the next hour's value.
WITH long AS (
UNPIVOT (SELECT time_hour, coalesce(mal_operation, 0) AS mal_operation, coalesce(forcebreak, 0) AS forcebreak, coalesce(sql, 0) AS sql,
                coalesce(xss, 0) AS xss, coalesce(file, 0) AS file, coalesce(command, 0) AS command FROM hourly_metrics)
ON mal_operation, forcebreak, sql, xss, file, command INTO NAME attack_type VALUE v
), points AS (
SELECT attack_type, time_hour, CAST(sum(v) AS DOUBLE) AS cur FROM long GROUP BY ALL
), around AS (
SELECT *, lag(cur) OVER w AS prev, lead(cur) OVER w AS next FROM points WINDOW w AS (PARTITION BY attack_type ORDER BY time_hour)
), guessed AS (
SELECT *, CASE WHEN prev IS NULL THEN cur WHEN cur = 0 THEN 0 WHEN prev = 0 THEN NULL
               ELSE trunc(cur * (1.0::DOUBLE + (cur - prev) / prev)) END AS guess FROM around
)
SELECT attack_type, count(*) AS forecasts, count(*) FILTER (guess IS NOT NULL AND next IS NOT NULL) AS scored,
       avg(abs(next - guess)) AS mean_error, avg(abs(next - cur)) FILTER (guess IS NOT NULL) AS repeat_error
FROM guessed GROUP BY attack_type
