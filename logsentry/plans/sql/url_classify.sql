-- Every request labelled by the lowest-priority rule with its exact URL, or 'no'.
SELECT q.request_id, q.url, coalesce(r.label, 'no') AS label
FROM web_requests q
LEFT JOIN (SELECT url, arg_min(label, priority) AS label FROM url_rules GROUP BY url) r ON q.url = r.url
