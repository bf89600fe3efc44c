-- with: product_view_backfill
SELECT * FROM product_view_backfill WHERE created_at = DATE '2024-06-30'
