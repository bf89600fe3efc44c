-- Recency, frequency and spending of each buyer.
-- with: sale_lines
SELECT user_id, (DATE '2024-06-30' - max(order_date))::INTEGER AS recency_days,
       count(DISTINCT order_id) AS order_count, sum(total)::BIGINT AS revenue
FROM sale_lines
WHERE order_date <= DATE '2024-06-30'
GROUP BY user_id
