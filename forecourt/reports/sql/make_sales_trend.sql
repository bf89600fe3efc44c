WITH sold AS (
    SELECT make, o.created_at AS order_date, sum(quantity) AS quantity
    FROM car_orders o JOIN products p ON p.id = o.product_id
    WHERE make IS NOT NULL AND o.created_at BETWEEN DATE '2023-07-01' AND DATE '2024-06-30'
    GROUP BY ALL
),
calendar AS (
    SELECT make, DATE '2023-07-01' + unnest(range(366))::INTEGER AS order_date FROM (SELECT DISTINCT make FROM sold)
),
weeks AS (
    SELECT make, order_date, coalesce(quantity, 0)::BIGINT AS units,
           CASE WHEN order_date >= DATE '2023-07-07' THEN
               sum(coalesce(quantity, 0)) OVER (PARTITION BY make ORDER BY order_date ROWS 6 PRECEDING)
           END::BIGINT AS units_7d
    FROM calendar LEFT JOIN sold USING (make, order_date)
),
compared AS (SELECT *, lag(units_7d, 7) OVER (PARTITION BY make ORDER BY order_date) AS earlier FROM weeks)
SELECT make, order_date, units, units_7d, CASE WHEN earlier > 0 THEN (units_7d - earlier) / earlier END AS growth
FROM compared
