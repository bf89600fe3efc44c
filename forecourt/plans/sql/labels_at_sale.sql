-- with: shop_changes
WITH states AS (
    SELECT id, CAST(-9223372036854775808 AS BIGINT) AS since, {make: make, model: model, category: category,
           model_year: model_year, inventory_id: inventory_id} AS labels
    FROM products
    UNION
    SELECT id, log_pos, CASE WHEN op <> 'd' THEN {make: make, model: model, category: category,
           model_year: model_year, inventory_id: inventory_id} END
    FROM shop_changes WHERE source_table = 'Products' AND id IS NOT NULL
),
placed AS (
    SELECT DISTINCT log_pos, id AS order_id, product_id, quantity
    FROM shop_changes WHERE source_table = 'Orders' AND op = 'c' AND id IS NOT NULL
)
SELECT o.*, labels IS NOT NULL AS was_listed, labels.*
FROM placed o ASOF LEFT JOIN states s ON s.id = o.product_id AND o.log_pos > s.since
