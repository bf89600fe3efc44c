-- with: speed_rows
SELECT product_id, make, model, category, payment, sold, revenue, inv_quantity, created_at
FROM speed_rows
WHERE view_date = DATE '2024-06-30'
ORDER BY product_id, created_at, payment NULLS FIRST
