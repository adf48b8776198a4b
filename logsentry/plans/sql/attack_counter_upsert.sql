-- Stored hourly mal_operation counters plus the new events per valid hour.
WITH stored AS (
  SELECT time_hour, CAST(sum(coalesce(mal_operation, 0)) AS BIGINT) AS v FROM hourly_metrics GROUP BY 1
), delta AS (
  SELECT time_hour, count(*) AS v FROM (
    SELECT *,
         CASE WHEN TRY_CAST(printf('%04d-%02d-%02d', y, m, d) AS DATE) IS NOT NULL AND y BETWEEN 1 AND 9999
              THEN printf('%04d-%02d-%02d', y, m, d) END AS time_day,
         CASE WHEN TRY_CAST(printf('%04d-%02d-%02d', y, m, d) AS DATE) IS NOT NULL AND y BETWEEN 1 AND 9999 AND h BETWEEN 0 AND 23
              THEN printf('%04d-%02d-%02d %02d:00:00', y, m, d, h) END AS time_hour
  FROM (SELECT *, CASE WHEN regexp_full_match(year, '[0-9]+') THEN TRY_CAST(year AS INTEGER) END AS y,
         CASE WHEN regexp_full_match(month, '[0-9]+') THEN TRY_CAST(month AS INTEGER) END AS m,
         CASE WHEN regexp_full_match(day, '[0-9]+') THEN TRY_CAST(day AS INTEGER) END AS d,
         CASE WHEN regexp_full_match(hour, '[0-9]+') THEN TRY_CAST(hour AS INTEGER) END AS h FROM event_labels)
  ) WHERE intrusion = 'mal_operation' AND time_hour IS NOT NULL GROUP BY 1
)
SELECT coalesce(s.time_hour, d.time_hour) AS time_hour,
       CAST(coalesce(s.v, 0) + coalesce(d.v, 0) AS BIGINT) AS mal_operation
FROM stored s FULL OUTER JOIN delta d ON s.time_hour = d.time_hour
