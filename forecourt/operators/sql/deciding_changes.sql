-- The last change to each row of each table.
-- with: shop_changes
SELECT * FROM shop_changes WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_table, id ORDER BY log_pos DESC) = 1
