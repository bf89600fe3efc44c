-- The orders with a positive quantity and amount.
SELECT o.id AS order_id, o.created_at AS order_date, o.product_id,
       CAST(sum(d.total) AS DOUBLE) / o.quantity AS unit_price
FROM car_orders o JOIN order_detail d ON d.order_id = o.id
WHERE o.quantity > 0
GROUP BY o.id, o.created_at, o.product_id, o.quantity
HAVING sum(d.total) > 0
