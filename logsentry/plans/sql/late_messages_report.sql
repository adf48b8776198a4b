-- Per topic: how far broker time lags behind the event time inside the message.
WITH m AS (
  SELECT topic, msg_time,
         json_extract_string(CASE WHEN json_valid(value) THEN (CASE WHEN json_type(value) = 'OBJECT' THEN value END) END,
           CASE topic WHEN 'windowslogin' THEN '$.collecttime'
                      WHEN 'netstdsonline' THEN '$.attack_time' ELSE '$.time' END) AS et
  FROM topic_messages
), d AS (
  SELECT topic,
         epoch_us(msg_time) - epoch_us(CASE WHEN regexp_full_match(et, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                                        THEN try_strptime(et, '%Y-%m-%d %H:%M:%S') END) AS delay_us
  FROM m
)
SELECT topic, count(*) AS messages, count(delay_us) AS with_event_time,
       count(*) FILTER (WHERE delay_us > 3600000000) AS late,
       CAST(floor(max(delay_us) / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY topic
