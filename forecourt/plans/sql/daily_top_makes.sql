-- with: message_pairs
WITH makes AS (
    SELECT view_date, make, coalesce(sum(quantity), 0)::BIGINT AS sold
    FROM message_pairs WHERE make IS NOT NULL GROUP BY ALL
)
SELECT view_date, (row_number() OVER (PARTITION BY view_date ORDER BY sold DESC, make))::INTEGER AS make_rank,
       make, sold
FROM makes
QUALIFY make_rank <= 10
