-- with: sale_lines, newest_profiles
WITH sums AS (
    SELECT country, make, model, coalesce(sum(quantity), 0)::BIGINT AS sold, sum(total)::BIGINT AS revenue
    FROM sale_lines JOIN products p ON p.id = product_id JOIN newest_profiles USING (user_id)
    WHERE country IS NOT NULL AND make IS NOT NULL AND model IS NOT NULL
    GROUP BY ALL
)
SELECT country, (row_number() OVER (PARTITION BY country ORDER BY revenue DESC, make, model))::INTEGER AS model_rank,
       make, model, sold, revenue
FROM sums
QUALIFY model_rank <= 5
