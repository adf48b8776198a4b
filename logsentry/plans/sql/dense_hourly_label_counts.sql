-- Events per hour of 2024-03-01..2024-03-30 and intrusion label, zeros included.
WITH grid AS (
  SELECT strftime(h, '%Y-%m-%d %H:00:00') AS time_hour, l AS intrusion
  FROM range(TIMESTAMP '2024-03-01 00:00:00', TIMESTAMP '2024-03-31 00:00:00', INTERVAL 1 HOUR) t(h),
       (VALUES ('mal_operation'), ('forcebreak'), ('sql'), ('xss'), ('normal')) v(l)
), c AS (
  SELECT time_hour, intrusion, count(*) AS events FROM (
    SELECT *,
         CASE WHEN TRY_CAST(printf('%04d-%02d-%02d', y, m, d) AS DATE) IS NOT NULL AND y BETWEEN 1 AND 9999
              THEN printf('%04d-%02d-%02d', y, m, d) END AS time_day,
         CASE WHEN TRY_CAST(printf('%04d-%02d-%02d', y, m, d) AS DATE) IS NOT NULL AND y BETWEEN 1 AND 9999 AND h BETWEEN 0 AND 23
              THEN printf('%04d-%02d-%02d %02d:00:00', y, m, d, h) END AS time_hour
  FROM (SELECT *, CASE WHEN regexp_full_match(year, '[0-9]+') THEN TRY_CAST(year AS INTEGER) END AS y,
         CASE WHEN regexp_full_match(month, '[0-9]+') THEN TRY_CAST(month AS INTEGER) END AS m,
         CASE WHEN regexp_full_match(day, '[0-9]+') THEN TRY_CAST(day AS INTEGER) END AS d,
         CASE WHEN regexp_full_match(hour, '[0-9]+') THEN TRY_CAST(hour AS INTEGER) END AS h FROM event_labels)
  ) WHERE time_hour IS NOT NULL GROUP BY 1, 2
)
SELECT g.time_hour, g.intrusion, coalesce(c.events, 0) AS events
FROM grid g LEFT JOIN c ON g.time_hour = c.time_hour AND g.intrusion = c.intrusion
