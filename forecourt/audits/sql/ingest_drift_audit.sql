-- with: deciding_changes
WITH lake(table_name, id, content) AS (
    SELECT 'inventory', id, json_array(quantity) FROM inventory
    UNION ALL SELECT 'products', id, json_array(category, created_at, inventory_id, make, model, model_year)
        FROM products
    UNION ALL SELECT 'users', id, json_array(email, firstname, lastname, username) FROM users
    UNION ALL SELECT 'user_detail', id, json_array(address, city, country, postcode, user_id) FROM user_detail
    UNION ALL SELECT 'car_orders', id, json_array(created_at, product_id, quantity) FROM car_orders
    UNION ALL SELECT 'order_detail', id, json_array(order_id, payment, total, user_id) FROM order_detail
),
source(table_name, id, op, log_pos, content) AS (
    SELECT 'inventory', id, op, log_pos, json_array(quantity)
        FROM deciding_changes WHERE source_table = 'Inventory'
    UNION ALL SELECT 'products', id, op, log_pos,
                     json_array(category, created_at, inventory_id, make, model, model_year)
        FROM deciding_changes WHERE source_table = 'Products'
    UNION ALL SELECT 'users', id, op, log_pos, json_array(email, firstname, lastname, username)
        FROM deciding_changes WHERE source_table = 'Users'
    UNION ALL SELECT 'user_detail', id, op, log_pos, json_array(address, city, country, postcode, user_id)
        FROM deciding_changes WHERE source_table = 'User_detail'
    UNION ALL SELECT 'car_orders', id, op, log_pos, json_array(created_at, product_id, quantity)
        FROM deciding_changes WHERE source_table = 'Orders'
    UNION ALL SELECT 'order_detail', id, op, log_pos, json_array(order_id, payment, total, user_id)
        FROM deciding_changes WHERE source_table = 'Order_detail'
),
marks AS (SELECT table_name, max(id) AS highest FROM lake GROUP BY table_name)
SELECT table_name, s.id AS row_id,
       CASE WHEN op = 'd' AND l.id IS NOT NULL THEN 'missed_delete'
            WHEN op <> 'd' AND l.id IS NULL AND s.id < highest THEN 'missed_insert'
            WHEN op <> 'd' AND l.content <> s.content THEN 'missed_update' END AS drift,
       log_pos
FROM source s LEFT JOIN lake l USING (table_name, id) LEFT JOIN marks USING (table_name)
WHERE drift IS NOT NULL
