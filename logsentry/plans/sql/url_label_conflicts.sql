-- Rule URLs under two or more labels, with the winning label.
SELECT url, list_sort(list_distinct(list(label))) AS labels, arg_min(label, priority) AS chosen
FROM url_rules GROUP BY url HAVING count(DISTINCT label) >= 2
