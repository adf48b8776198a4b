-- Successful logons whose source had failed more than twice in the 24 hours before.
WITH timed AS (
SELECT srcip, destip, collecttime, loginresult, TRY_CAST(collecttime AS TIMESTAMP) AS t
FROM login_events WHERE regexp_full_match(collecttime, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND TRY_CAST(collecttime AS TIMESTAMP) IS NOT NULL
)
SELECT s.srcip, s.destip, s.collecttime, count(*) AS failures, max(f.collecttime) AS last_failure
FROM (SELECT DISTINCT srcip, destip, collecttime, t FROM timed WHERE loginresult = '528') s
JOIN timed f ON f.srcip = s.srcip AND f.loginresult IN ('529', '537') AND f.t < s.t AND f.t >= s.t - INTERVAL 24 HOUR
GROUP BY s.srcip, s.destip, s.collecttime HAVING count(*) > 2
