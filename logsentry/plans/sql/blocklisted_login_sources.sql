-- Logon records whose source address is blocklisted, each once.
SELECT l.* FROM login_events l
WHERE EXISTS (SELECT 1 FROM ip_blocklist b WHERE b.ip = l.srcip)
