-- Labelled attack requests per UTC hour and label.
SELECT strftime(q.req_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:00:00') AS time_hour, r.label, count(*) AS requests
FROM web_requests q
JOIN (SELECT url, arg_min(label, priority) AS label FROM url_rules GROUP BY url) r ON q.url = r.url
GROUP BY 1, 2
