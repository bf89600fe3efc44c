-- with: sale_lines, newest_profiles
SELECT detail_id, order_id, order_date, product_id, make, model, category, i.quantity AS inv_quantity,
       l.user_id, firstname || ' ' || lastname AS fullname, country, payment, l.quantity, total
FROM sale_lines l
LEFT JOIN products p ON p.id = l.product_id
LEFT JOIN inventory i ON i.id = p.inventory_id
LEFT JOIN users u ON u.id = l.user_id
LEFT JOIN newest_profiles n ON n.user_id = l.user_id
