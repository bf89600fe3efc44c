-- with: priced_orders
WITH usual AS (
    SELECT product_id, median(unit_price) AS median_price FROM priced_orders GROUP BY product_id HAVING count(*) >= 5
)
SELECT order_id, product_id, unit_price, median_price,
       CASE WHEN unit_price > 3 * median_price THEN 'high' WHEN unit_price < median_price / 3 THEN 'low' END
           AS direction
FROM priced_orders JOIN usual USING (product_id)
WHERE direction IS NOT NULL
