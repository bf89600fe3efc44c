-- with: sale_lines
WITH earners AS (
    SELECT product_id, sum(total)::BIGINT AS revenue
    FROM sale_lines JOIN products p ON p.id = product_id
    GROUP BY product_id HAVING sum(total) > 0
),
ranked AS (
    SELECT *, row_number() OVER best AS revenue_rank, sum(revenue) OVER best AS cumulative,
           sum(revenue) OVER () AS whole
    FROM earners
    WINDOW best AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, revenue, revenue_rank, cumulative / whole AS cumulative_share,
       CASE WHEN (cumulative - revenue) * 100 < whole * 80 THEN 'A'
            WHEN (cumulative - revenue) * 100 < whole * 95 THEN 'B' ELSE 'C' END AS revenue_class
FROM ranked
