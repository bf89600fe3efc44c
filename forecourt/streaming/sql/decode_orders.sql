-- with: order_messages
SELECT msg_offset, DATE '2024-06-30' AS order_created_at, order_id, product_id, quantity FROM order_messages
