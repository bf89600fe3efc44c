-- with: sale_lines, stocked_products, message_pairs
WITH closed AS (
    SELECT * FROM sale_lines JOIN stocked_products USING (product_id) WHERE order_date < DATE '2024-06-30'
),
lines AS (
    SELECT product_id, quantity AS closed_units, 0 AS open_units, total FROM closed
    UNION ALL
    SELECT product_id, 0, quantity, total
    FROM message_pairs ANTI JOIN closed USING (detail_id)
    WHERE view_date = DATE '2024-06-30'
)
SELECT product_id, make, model, category,
       coalesce(sum(closed_units), 0)::BIGINT AS closed_sold, coalesce(sum(open_units), 0)::BIGINT AS open_sold,
       closed_sold + open_sold AS sold, coalesce(sum(total), 0)::BIGINT AS revenue
FROM lines JOIN stocked_products USING (product_id)
GROUP BY product_id, make, model, category
