-- with: speed_rows
WITH shown AS (
    SELECT * FROM speed_rows
    WHERE view_date = DATE '2024-06-30' AND category IN ('Saloon', 'Crossover', 'Roadster')
),
makes AS (SELECT make, coalesce(sum(sold), 0) AS sold FROM shown WHERE make IS NOT NULL GROUP BY make),
payments AS (SELECT payment, count(*) AS view_rows FROM shown WHERE payment IS NOT NULL GROUP BY payment),
stock AS (
    SELECT product_id, make, model, category, coalesce(sum(sold), 0) AS sold,
           inv_quantity - coalesce(sum(sold), 0) AS leftover
    FROM shown
    WHERE make IS NOT NULL AND model IS NOT NULL AND inv_quantity IS NOT NULL
    GROUP BY product_id, make, model, category, inv_quantity
),
panels AS (
    SELECT 'totals' AS panel, 1 AS row_no, coalesce(sum(sold), 0) AS sold, coalesce(sum(revenue), 0) AS revenue
    FROM shown
    UNION ALL BY NAME
    SELECT 'top_makes' AS panel, row_number() OVER (ORDER BY sold DESC, make) AS row_no, *
    FROM makes QUALIFY row_no <= 10
    UNION ALL BY NAME
    SELECT 'payments' AS panel, row_number() OVER (ORDER BY view_rows DESC, payment) AS row_no, * FROM payments
    UNION ALL BY NAME
    SELECT 'stock' AS panel, row_number() OVER (ORDER BY leftover, product_id) AS row_no, * FROM stock
)
SELECT panel, row_no, product_id, make, model, category, payment, sold::BIGINT AS sold,
       revenue::BIGINT AS revenue, view_rows, leftover::BIGINT AS leftover
FROM panels
