-- Blocklisted connection hits per blocklist source.
SELECT b.list_source, count(*) AS hits, count(DISTINCT c.id) AS connections
FROM connections c JOIN ip_blocklist b ON c.dst_ip = b.ip
GROUP BY b.list_source
