-- with: first_orders
WITH placed AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, msg_ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start,
           make, quantity
    FROM first_orders JOIN products ON products.id = product_id
    WHERE make IS NOT NULL
)
SELECT window_start, make, count(*) AS order_count, coalesce(sum(quantity), 0)::BIGINT AS units
FROM placed
GROUP BY ALL
