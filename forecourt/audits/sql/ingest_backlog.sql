-- with: deciding_changes
WITH marks(table_name, source_table, highest_id) AS (
    SELECT 'inventory', 'Inventory', max(id) FROM inventory
    UNION ALL SELECT 'products', 'Products', max(id) FROM products
    UNION ALL SELECT 'users', 'Users', max(id) FROM users
    UNION ALL SELECT 'user_detail', 'User_detail', max(id) FROM user_detail
    UNION ALL SELECT 'car_orders', 'Orders', max(id) FROM car_orders
    UNION ALL SELECT 'order_detail', 'Order_detail', max(id) FROM order_detail
)
SELECT table_name, highest_id, count(id) AS waiting_rows, max(id) AS highest_waiting_id
FROM marks m
LEFT JOIN deciding_changes c ON c.source_table = m.source_table AND op <> 'd' AND (id <= highest_id) IS NOT TRUE
GROUP BY table_name, highest_id
HAVING highest_id IS NOT NULL OR count(id) > 0
