-- with: message_pairs
SELECT view_date, product_id, make, model, category, payment, sum(quantity)::BIGINT AS sold,
       sum(total)::BIGINT AS revenue, inv_quantity
FROM message_pairs
GROUP BY ALL
