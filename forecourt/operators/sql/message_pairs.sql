-- Every order message with every detail message of its order, for products that have an inventory row.
-- with: order_messages, detail_messages, stocked_products
SELECT greatest(o.msg_ts, d.msg_ts) AS paired_at, CAST(paired_at AS DATE) AS view_date,
       product_id, make, model, category, inv_quantity, detail_id, payment, quantity, total
FROM order_messages o JOIN detail_messages d USING (order_id) JOIN stocked_products USING (product_id)
