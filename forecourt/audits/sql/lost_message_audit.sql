-- with: order_messages, detail_messages, sale_lines
SELECT 'order_topic' AS topic, id AS row_id, 'no_message' AS finding
FROM car_orders ANTI JOIN order_messages ON order_id = id WHERE created_at >= DATE '2024-05-01'
UNION
SELECT 'order_topic', order_id, 'no_row'
FROM order_messages ANTI JOIN car_orders ON order_id = id WHERE order_id IS NOT NULL
UNION
SELECT 'detail_topic', detail_id, 'no_message'
FROM sale_lines ANTI JOIN detail_messages USING (detail_id) WHERE order_date >= DATE '2024-05-01'
UNION
SELECT 'detail_topic', detail_id, 'no_row'
FROM detail_messages ANTI JOIN order_detail ON detail_id = id WHERE detail_id IS NOT NULL
