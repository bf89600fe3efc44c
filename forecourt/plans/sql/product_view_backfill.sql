-- with: sale_lines, stocked_products
SELECT product_id, make, model, category, sum(quantity)::BIGINT AS sold, sum(total)::BIGINT AS revenue,
       (inv_quantity - sum(quantity))::BIGINT AS leftover, order_date AS created_at
FROM sale_lines JOIN stocked_products USING (product_id)
WHERE order_date IS NOT NULL
GROUP BY order_date, product_id, make, model, category, inv_quantity
