-- Blocklisted connection hits per asset department.
SELECT c.asset_department, count(*) AS hits, count(DISTINCT c.id) AS connections,
       count(DISTINCT c.dst_ip) AS distinct_ips
FROM connections c JOIN ip_blocklist b ON c.dst_ip = b.ip
GROUP BY c.asset_department
