-- Per group of the 14 burst keys other than the time, and per second with records:
-- the records of that group in the 60 seconds ending at that second, where 3 or more.
-- '/' date separators read as '-'; records without a valid time are left out.
WITH stamped AS (
    SELECT loginresult, destip, srcip, srccountrycode, srccountry, srccity,
           destcountrycode, destcountry, destcity, srclatitude, srclongitude,
           destlatitude, destlongitude, collectequpip,
           replace(collecttime, '/', '-') AS span_end
    FROM login_events
), per_second AS (
    SELECT loginresult, destip, srcip, srccountrycode, srccountry, srccity,
           destcountrycode, destcountry, destcity, srclatitude, srclongitude,
           destlatitude, destlongitude, collectequpip, span_end,
           CAST(epoch(try_strptime(span_end, '%Y-%m-%d %H:%M:%S')) AS BIGINT) AS sec,
           count(*) AS n
    FROM stamped
    WHERE regexp_full_match(span_end, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    GROUP BY ALL
)
SELECT a.loginresult, a.destip, a.srcip, a.srccountrycode, a.srccountry, a.srccity,
       a.destcountrycode, a.destcountry, a.destcity, a.srclatitude, a.srclongitude,
       a.destlatitude, a.destlongitude, a.collectequpip, a.span_end,
       sum(b.n) AS span_records
FROM per_second a
JOIN per_second b
  ON a.loginresult IS NOT DISTINCT FROM b.loginresult
 AND a.destip IS NOT DISTINCT FROM b.destip
 AND a.srcip IS NOT DISTINCT FROM b.srcip
 AND a.srccountrycode IS NOT DISTINCT FROM b.srccountrycode
 AND a.srccountry IS NOT DISTINCT FROM b.srccountry
 AND a.srccity IS NOT DISTINCT FROM b.srccity
 AND a.destcountrycode IS NOT DISTINCT FROM b.destcountrycode
 AND a.destcountry IS NOT DISTINCT FROM b.destcountry
 AND a.destcity IS NOT DISTINCT FROM b.destcity
 AND a.srclatitude IS NOT DISTINCT FROM b.srclatitude
 AND a.srclongitude IS NOT DISTINCT FROM b.srclongitude
 AND a.destlatitude IS NOT DISTINCT FROM b.destlatitude
 AND a.destlongitude IS NOT DISTINCT FROM b.destlongitude
 AND a.collectequpip IS NOT DISTINCT FROM b.collectequpip
 AND b.sec BETWEEN a.sec - 59 AND a.sec
WHERE a.sec IS NOT NULL AND b.sec IS NOT NULL
GROUP BY ALL
HAVING sum(b.n) >= 3
