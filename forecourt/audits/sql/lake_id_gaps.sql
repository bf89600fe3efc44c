WITH ids(table_name, id) AS (
    SELECT 'inventory', id FROM inventory
    UNION ALL SELECT 'products', id FROM products
    UNION ALL SELECT 'users', id FROM users
    UNION ALL SELECT 'user_detail', id FROM user_detail
    UNION ALL SELECT 'car_orders', id FROM car_orders
    UNION ALL SELECT 'order_detail', id FROM order_detail
),
neighbours AS (SELECT *, lag(id) OVER (PARTITION BY table_name ORDER BY id) AS id_before FROM ids)
SELECT table_name, id_before + 1 AS first_missing, id - 1 AS last_missing, id - id_before - 1 AS missing_ids
FROM neighbours
WHERE id > id_before + 1
