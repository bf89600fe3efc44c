-- with: order_messages, detail_messages
SELECT o.msg_offset AS order_offset, d.msg_offset AS detail_offset, order_id, product_id, quantity, detail_id,
       payment, total, user_id, greatest(o.msg_ts, d.msg_ts) AS paired_at
FROM order_messages o JOIN detail_messages d USING (order_id)
WHERE d.msg_ts BETWEEN o.msg_ts - INTERVAL 1 HOUR AND o.msg_ts + INTERVAL 1 HOUR
