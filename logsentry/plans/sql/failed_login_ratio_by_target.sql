-- Per target host: attempts, failures and the failure share.
SELECT destip, count(*) AS attempts,
       count(*) FILTER (WHERE loginresult IN ('529', '537')) AS failures,
       CAST(count(*) FILTER (WHERE loginresult IN ('529', '537')) AS DOUBLE) / count(*) AS ratio
FROM login_events GROUP BY destip
