-- with: sale_lines
WITH purchases AS (
    SELECT DISTINCT user_id, order_id, order_date, make
    FROM sale_lines JOIN products p ON p.id = product_id
    WHERE order_date IS NOT NULL AND make IS NOT NULL
),
steps AS (
    SELECT user_id, make AS from_make, lead(make) OVER (PARTITION BY user_id ORDER BY order_date, order_id) AS to_make
    FROM purchases
)
SELECT from_make, to_make, count(*) AS moves, count(DISTINCT user_id) AS buyers,
       count(*) / sum(count(*)) OVER (PARTITION BY from_make) AS share
FROM steps
WHERE to_make IS NOT NULL
GROUP BY from_make, to_make
