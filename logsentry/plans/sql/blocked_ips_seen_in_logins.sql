-- Blocklisted addresses that also appear as logon sources.
SELECT DISTINCT l.srcip AS ip FROM login_events l
WHERE l.srcip IN (SELECT ip FROM ip_blocklist)
