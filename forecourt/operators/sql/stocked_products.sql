-- The products that have an inventory row.
SELECT p.id AS product_id, p.make, p.model, p.category, p.inventory_id, i.quantity AS inv_quantity
FROM products p JOIN inventory i ON i.id = p.inventory_id
