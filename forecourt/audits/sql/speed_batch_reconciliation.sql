-- with: sale_lines, stocked_products, message_pairs
WITH batch AS (
    SELECT order_date AS view_date, product_id, coalesce(sum(quantity), 0)::BIGINT AS batch_sold,
           sum(total)::BIGINT AS batch_revenue
    FROM sale_lines JOIN stocked_products USING (product_id) GROUP BY ALL
),
speed AS (
    SELECT view_date, product_id, coalesce(sum(quantity), 0)::BIGINT AS speed_sold,
           coalesce(sum(total), 0)::BIGINT AS speed_revenue
    FROM message_pairs GROUP BY ALL
)
SELECT view_date, product_id, batch_sold, speed_sold, batch_revenue, speed_revenue,
       CASE WHEN speed_sold IS NULL THEN 'batch_only' WHEN batch_sold IS NULL THEN 'speed_only'
            WHEN batch_sold = speed_sold AND batch_revenue = speed_revenue THEN 'match' ELSE 'differs' END AS status
FROM batch FULL JOIN speed USING (view_date, product_id)
WHERE view_date BETWEEN DATE '2024-05-01' AND DATE '2024-06-30'
