-- with: sale_lines
SELECT l.user_id, firstname || ' ' || lastname AS fullname, country, sum(quantity)::BIGINT AS purchased,
       sum(total)::BIGINT AS revenue, order_date AS created_at
FROM sale_lines l JOIN user_detail p ON p.id = l.user_id JOIN users u ON u.id = p.user_id
WHERE order_date = DATE '2024-06-30'
GROUP BY ALL
