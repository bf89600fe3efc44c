-- with: shop_changes
WITH names(source_table, table_name) AS (
    VALUES ('Inventory', 'inventory'), ('Products', 'products'), ('Users', 'users'),
           ('User_detail', 'user_detail'), ('Orders', 'car_orders'), ('Order_detail', 'order_detail')
),
extended AS (
    SELECT table_name, id, inventory_id, product_id, order_id, user_id, payment, total
    FROM shop_changes JOIN names USING (source_table) WHERE op = 'c'
    UNION ALL BY NAME SELECT 'inventory' AS table_name, id FROM inventory
    UNION ALL BY NAME SELECT 'products' AS table_name, id, inventory_id FROM products
    UNION ALL BY NAME SELECT 'users' AS table_name, id FROM users
    UNION ALL BY NAME SELECT 'user_detail' AS table_name, id, user_id FROM user_detail
    UNION ALL BY NAME SELECT 'car_orders' AS table_name, id, product_id FROM car_orders
    UNION ALL BY NAME SELECT 'order_detail' AS table_name, * FROM order_detail
),
ids AS (SELECT table_name AS parent, id FROM extended WHERE id IS NOT NULL),
findings(table_name, rule_name, column_name, row_id) AS (
    SELECT parent, 'duplicate_key', 'id', id FROM ids QUALIFY count(*) OVER (PARTITION BY parent, id) > 1
    UNION ALL SELECT table_name, 'null_value', 'id', id FROM extended WHERE id IS NULL
    UNION ALL SELECT table_name, 'null_value', 'product_id', id FROM extended
        WHERE table_name = 'car_orders' AND product_id IS NULL
    UNION ALL SELECT table_name, 'null_value', 'order_id', id FROM extended
        WHERE table_name = 'order_detail' AND order_id IS NULL
    UNION ALL SELECT table_name, 'null_value', 'payment', id FROM extended
        WHERE table_name = 'order_detail' AND payment IS NULL
    UNION ALL SELECT table_name, 'null_value', 'total', id FROM extended
        WHERE table_name = 'order_detail' AND total IS NULL
    UNION ALL SELECT table_name, 'null_value', 'user_id', id FROM extended
        WHERE table_name = 'order_detail' AND user_id IS NULL
    UNION ALL SELECT table_name, 'orphan', 'user_id', id FROM extended
        WHERE table_name IN ('user_detail', 'order_detail') AND user_id IS NOT NULL
            AND user_id NOT IN (SELECT id FROM ids WHERE parent = 'users')
    UNION ALL SELECT table_name, 'orphan', 'inventory_id', id FROM extended
        WHERE table_name = 'products' AND inventory_id IS NOT NULL
            AND inventory_id NOT IN (SELECT id FROM ids WHERE parent = 'inventory')
    UNION ALL SELECT table_name, 'orphan', 'order_id', id FROM extended
        WHERE table_name = 'order_detail' AND order_id IS NOT NULL
            AND order_id NOT IN (SELECT id FROM ids WHERE parent = 'car_orders')
)
SELECT *, count(*) AS row_count FROM findings GROUP BY ALL
