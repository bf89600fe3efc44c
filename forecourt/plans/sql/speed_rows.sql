-- The speed view's partial sums, one set per five seconds.
-- with: message_pairs
SELECT view_date, time_bucket(INTERVAL 5 SECOND, paired_at) AS created_at, product_id, make, model, category,
       payment, inv_quantity, count(*) AS pair_count, sum(quantity)::BIGINT AS sold, sum(total)::BIGINT AS revenue
FROM message_pairs
GROUP BY ALL
