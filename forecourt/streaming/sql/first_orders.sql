-- The earliest message of each order.
-- with: order_messages
SELECT * FROM order_messages WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY msg_ts, msg_offset) = 1
