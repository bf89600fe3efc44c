WITH sales AS (
    SELECT date_trunc('month', o.created_at)::DATE AS order_month, product_id,
           sum(quantity) AS units, sum(paid) AS revenue
    FROM car_orders o
    JOIN (SELECT order_id, sum(total) AS paid FROM order_detail GROUP BY order_id) ON order_id = o.id
    WHERE o.created_at IS NOT NULL AND quantity > 0 AND product_id IN (SELECT id FROM products)
    GROUP BY ALL
),
compared AS (
    SELECT *, (units - old_units) * old_revenue // old_units AS volume
    FROM sales FULL JOIN (
        SELECT (order_month + INTERVAL 1 MONTH)::DATE AS order_month, product_id,
               units AS old_units, revenue AS old_revenue
        FROM sales
    ) USING (order_month, product_id)
)
SELECT order_month, make, coalesce(sum(old_revenue), 0)::BIGINT AS previous_revenue,
       coalesce(sum(volume), 0)::BIGINT AS volume_effect,
       coalesce(sum(revenue - old_revenue - volume), 0)::BIGINT AS price_effect,
       coalesce(sum(revenue) FILTER (old_units IS NULL), 0)::BIGINT AS new_revenue,
       coalesce(sum(old_revenue) FILTER (units IS NULL), 0)::BIGINT AS lost_revenue,
       coalesce(sum(revenue), 0)::BIGINT AS revenue
FROM compared JOIN products p ON p.id = product_id
WHERE order_month > (SELECT min(order_month) FROM sales) AND order_month <= (SELECT max(order_month) FROM sales)
GROUP BY order_month, make
