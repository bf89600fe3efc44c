-- with: sale_lines
WITH lines AS (
    SELECT l.*, CAST(date_trunc('month', order_date) AS DATE) AS order_month, make, category
    FROM sale_lines l JOIN products p ON p.id = l.product_id
)
SELECT GROUPING(order_month, make, category)::INTEGER AS rollup_level, order_month, make, category,
       count(DISTINCT order_id) AS order_count, count(DISTINCT user_id) AS buyers,
       coalesce(sum(quantity), 0)::BIGINT AS sold, sum(total)::BIGINT AS revenue
FROM lines
GROUP BY CUBE (order_month, make, category)
HAVING count(*) > 0
