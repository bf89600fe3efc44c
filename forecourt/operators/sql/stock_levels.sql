-- Each stock row's level from a log position on; the table itself comes before every position.
-- with: shop_changes
SELECT id AS inventory_id, CAST(-9223372036854775808 AS BIGINT) AS since, quantity AS stock, true AS is_live
FROM inventory
UNION
SELECT id, log_pos, CASE WHEN op <> 'd' THEN quantity END, op <> 'd'
FROM shop_changes WHERE source_table = 'Inventory' AND id IS NOT NULL
