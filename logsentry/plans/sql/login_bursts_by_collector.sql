-- Groups of 3+ logon records per collector, collect time and status code.
SELECT collectequp, collecttime, statuscode, count(*) AS sum
FROM login_events
GROUP BY collectequp, collecttime, statuscode
HAVING count(*) >= 3
