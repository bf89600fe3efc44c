-- with: first_orders, stocked_products
WITH sequence AS (
    SELECT CAST(msg_ts AS DATE) AS view_date, product_id, order_id, msg_ts, msg_offset,
           inv_quantity - sum(coalesce(quantity, 0))
               OVER (PARTITION BY CAST(msg_ts AS DATE), product_id ORDER BY msg_ts, msg_offset) AS stock_left
    FROM first_orders JOIN stocked_products USING (product_id)
)
SELECT view_date, product_id, order_id, msg_ts AS alerted_at, stock_left::BIGINT AS leftover
FROM sequence
WHERE stock_left <= 0
QUALIFY row_number() OVER (PARTITION BY view_date, product_id ORDER BY msg_ts, msg_offset) = 1
