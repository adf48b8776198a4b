-- Stored counters plus every batch's deltas once, and the batches folded in.
WITH deltas AS (
SELECT query_id, batch_id, time_hour, max(mal_operation) AS n FROM counter_deltas GROUP BY ALL
), parts AS (
SELECT time_hour, coalesce(mal_operation, 0) AS n FROM hourly_metrics UNION ALL SELECT time_hour, n FROM deltas
)
SELECT 'counter' AS kind, time_hour, CAST(coalesce(sum(n), 0) AS BIGINT) AS mal_operation,
       CAST(NULL AS VARCHAR) AS query_id, CAST(NULL AS BIGINT) AS batch_id
FROM parts GROUP BY time_hour
UNION ALL
SELECT DISTINCT 'batch', CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT), query_id, batch_id FROM counter_deltas
