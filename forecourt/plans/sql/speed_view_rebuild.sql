-- with: speed_rows
SELECT concat_ws('_', 'speedView', day(view_date), month(view_date), year(view_date)) AS table_name,
       product_id, make, model, category, payment, sold, revenue, inv_quantity, created_at
FROM speed_rows
