-- with: sale_lines, buyers
SELECT user_id, fullname, country, sum(quantity)::BIGINT AS purchased, sum(total)::BIGINT AS revenue,
       order_date AS created_at
FROM sale_lines JOIN buyers USING (user_id)
WHERE order_date IS NOT NULL
GROUP BY ALL
