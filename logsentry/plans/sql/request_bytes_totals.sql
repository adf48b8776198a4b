-- Per method: byte totals three ways and counts.
SELECT method, CAST(sum(bytes) AS BIGINT) AS total_bytes,
       CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes_or_zero,
       count(*) AS requests, count(bytes) AS bytes_rows,
       CASE WHEN count(bytes) > 0 THEN CAST(sum(bytes) AS DOUBLE) / count(bytes) END AS mean_bytes
FROM web_requests GROUP BY method
