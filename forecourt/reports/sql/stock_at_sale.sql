-- with: shop_changes, stock_levels
WITH placed AS (
    SELECT DISTINCT c.log_pos, c.id AS order_id, c.product_id, c.quantity, p.inventory_id
    FROM shop_changes c LEFT JOIN products p ON p.id = c.product_id
    WHERE source_table = 'Orders' AND op = 'c' AND c.id IS NOT NULL
)
SELECT o.*, stock AS stock_before, quantity > stock AS oversold
FROM placed o ASOF LEFT JOIN stock_levels s ON s.inventory_id = o.inventory_id AND o.log_pos > s.since
