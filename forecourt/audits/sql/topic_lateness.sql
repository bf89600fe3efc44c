WITH messages AS (
    SELECT 'order_topic' AS topic, msg_offset, epoch_us(msg_ts) AS micros FROM order_topic
    UNION ALL
    SELECT 'detail_topic', msg_offset, epoch_us(msg_ts) FROM detail_topic
),
arrivals AS (
    SELECT *, (max(micros) OVER (PARTITION BY topic ORDER BY msg_offset) - micros) // 1000 AS lateness FROM messages
)
SELECT topic, CAST(make_timestamp(micros) AS DATE) AS msg_date, count(*) AS messages,
       count(*) FILTER (lateness > 60000) AS over_minute, count(*) FILTER (lateness > 3600000) AS over_hour,
       count(*) FILTER (lateness > 86400000) AS over_day, max(lateness) AS max_lateness_ms
FROM arrivals
GROUP BY ALL
