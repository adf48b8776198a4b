-- Connections to blocklisted IPs, once per matching blocklist entry.
SELECT c.* FROM connections c JOIN ip_blocklist b ON c.dst_ip = b.ip
