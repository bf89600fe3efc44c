-- with: stocked_products
WITH daily AS (
    SELECT inventory_id, inv_quantity, created_at AS order_date, coalesce(sum(quantity), 0)::BIGINT AS units
    FROM car_orders JOIN stocked_products USING (product_id)
    WHERE created_at IS NOT NULL
    GROUP BY ALL
),
carried AS (
    SELECT inventory_id, order_date, units, (sum(units) OVER to_date)::BIGINT AS units_to_date,
           (inv_quantity - sum(units) OVER to_date)::BIGINT AS leftover
    FROM daily
    WINDOW to_date AS (PARTITION BY inventory_id ORDER BY order_date)
)
SELECT *, order_date IS NOT DISTINCT FROM min(order_date) FILTER (leftover < 0) OVER (PARTITION BY inventory_id)
              AS first_shortfall
FROM carried
