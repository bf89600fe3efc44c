-- Every detail with its order.
SELECT d.id AS detail_id, d.order_id, o.created_at AS order_date, o.product_id, o.quantity,
       d.user_id, d.payment, d.total
FROM order_detail d JOIN car_orders o ON o.id = d.order_id
