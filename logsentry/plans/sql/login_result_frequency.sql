-- Logon records per result code, null as its own code.
SELECT loginresult, count(*) AS records FROM login_events GROUP BY loginresult
