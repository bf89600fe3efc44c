-- with: first_orders, detail_messages
SELECT order_id, product_id, quantity, msg_ts + INTERVAL 1 HOUR AS deadline
FROM first_orders o
WHERE NOT EXISTS (
    SELECT 1 FROM detail_messages d WHERE d.order_id = o.order_id AND d.msg_ts <= o.msg_ts + INTERVAL 1 HOUR
)
