-- Logon records that failed with a bad password (529) or another failure (537).
SELECT * FROM login_events WHERE loginresult IN ('529', '537')
