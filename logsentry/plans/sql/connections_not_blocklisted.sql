-- Connections whose destination is not blocklisted.
SELECT c.* FROM connections c
WHERE NOT EXISTS (SELECT 1 FROM ip_blocklist b WHERE b.ip = c.dst_ip)
