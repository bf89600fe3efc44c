-- What the demand forecast is measured against: the actual units, and the mean of the four weeks before.
WITH daily AS (
    SELECT make, o.created_at AS order_date, sum(quantity) AS units
    FROM car_orders o JOIN products p ON p.id = o.product_id
    WHERE make IS NOT NULL
    GROUP BY ALL
),
horizon AS (
    SELECT make, DATE '2024-06-03' + unnest(range(28))::INTEGER AS order_date,
           coalesce(sum(units) FILTER (daily.order_date >= DATE '2024-05-06'), 0) / 28 AS baseline
    FROM daily
    WHERE daily.order_date < DATE '2024-06-03'
    GROUP BY make
)
SELECT make, order_date AS forecast_date, coalesce(units, 0)::BIGINT AS actual, baseline
FROM horizon LEFT JOIN daily USING (make, order_date)
