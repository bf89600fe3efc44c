-- with: order_messages, detail_messages, stocked_products
WITH last_orders AS (
    SELECT * FROM order_messages WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY msg_ts DESC, msg_offset DESC) = 1
),
last_details AS (
    SELECT * FROM detail_messages WHERE detail_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY detail_id ORDER BY msg_ts DESC, msg_offset DESC) = 1
)
SELECT order_date, product_id, payment, count(*) AS details, coalesce(sum(quantity), 0)::BIGINT AS sold,
       coalesce(sum(total), 0)::BIGINT AS revenue
FROM last_orders JOIN last_details USING (order_id) JOIN stocked_products USING (product_id)
GROUP BY ALL
