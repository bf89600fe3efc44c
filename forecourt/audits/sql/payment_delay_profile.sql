-- with: first_orders, detail_messages
WITH first_payments AS (SELECT order_id, min(msg_ts) AS paid_at FROM detail_messages GROUP BY order_id),
waits AS (SELECT unnest([0, 5, 60, 600, 3600, 21600, 86400, 259200, 604800]) AS wait_seconds),
counts AS (
    SELECT wait_seconds, (SELECT count(*) FROM first_orders) AS order_count,
           (SELECT count(*) FROM first_orders JOIN first_payments USING (order_id)
            WHERE paid_at <= msg_ts + to_seconds(wait_seconds)) AS paid_in_time
    FROM waits
)
SELECT *, paid_in_time / nullif(order_count, 0) AS share FROM counts
