-- Each target's hourly logons against its own 168 hours before; hours without logons count 0.
WITH counts AS (
SELECT destip, date_trunc('hour', TRY_CAST(collecttime AS TIMESTAMP)) AS h, count(*) AS logons
FROM login_events WHERE regexp_full_match(collecttime, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND TRY_CAST(collecttime AS TIMESTAMP) IS NOT NULL GROUP BY ALL
), sums AS (
SELECT c.destip, c.h, c.logons, coalesce(sum(b.logons), 0)::DOUBLE AS s, coalesce(sum(b.logons * b.logons), 0)::DOUBLE AS q
FROM counts c LEFT JOIN counts b ON c.destip IS NOT DISTINCT FROM b.destip AND b.h < c.h AND b.h >= c.h - INTERVAL 168 HOUR
GROUP BY ALL
), measured AS (
SELECT destip, strftime(h, '%Y-%m-%d %H:00:00') AS time_hour, logons,
       CASE WHEN covered THEN s / 168 END AS mean, CASE WHEN covered THEN sqrt(168 * q - s * s) / 168 END AS deviation
FROM (SELECT *, h >= (SELECT min(h) FROM counts) + INTERVAL 168 HOUR AS covered FROM sums)
)
SELECT *, CASE WHEN deviation > 0 THEN (logons - mean) / deviation END AS score FROM measured
