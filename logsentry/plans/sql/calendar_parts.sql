-- Year, month, day and hour of every request time in UTC.
SELECT request_id,
       CAST(year(req_time AT TIME ZONE 'UTC') AS INTEGER) AS year,
       CAST(month(req_time AT TIME ZONE 'UTC') AS INTEGER) AS month,
       CAST(day(req_time AT TIME ZONE 'UTC') AS INTEGER) AS day,
       CAST(hour(req_time AT TIME ZONE 'UTC') AS INTEGER) AS hour
FROM web_requests
