-- with: shop_changes
WITH once AS (
    SELECT DISTINCT log_pos, source_table, id, op, before_row, after_row
    FROM shop_changes
    WHERE id IS NOT NULL
        AND source_table IN ('Inventory', 'Products', 'Users', 'User_detail', 'Orders', 'Order_detail')
),
chained AS (
    SELECT *, lag(log_pos) OVER history AS previous_pos, lag(op) OVER history AS previous_op,
           lag(after_row) OVER history AS previous_row
    FROM once
    WINDOW history AS (PARTITION BY source_table, id ORDER BY log_pos)
)
SELECT log_pos, source_table, id AS row_id, previous_pos,
       CASE WHEN op = 'c' AND previous_op <> 'd' THEN 'insert_of_live_row'
            WHEN op IN ('u', 'd') AND previous_op = 'd' THEN 'change_of_deleted_row'
            WHEN op IN ('u', 'd') AND (before_row = previous_row) IS NOT TRUE THEN 'image_mismatch' END AS problem
FROM chained
WHERE previous_pos IS NOT NULL AND problem IS NOT NULL
