WITH demand AS (
    SELECT i.id AS inventory_id, i.quantity AS stock,
           coalesce(sum(o.quantity) FILTER (o.created_at >= DATE '2024-06-03'), 0)::BIGINT AS units_28d,
           max(o.created_at) AS last_order_date
    FROM inventory i
    LEFT JOIN products p ON p.inventory_id = i.id
    LEFT JOIN car_orders o ON o.product_id = p.id AND o.created_at <= DATE '2024-06-30'
    GROUP BY ALL
)
SELECT *, CASE WHEN stock > 0 AND units_28d > 0 THEN stock::BIGINT * 28 / units_28d END AS days_of_cover,
       CASE WHEN stock IS NULL THEN 'unknown' WHEN stock <= 0 THEN 'out' WHEN units_28d <= 0 THEN 'idle'
            WHEN stock < units_28d THEN 'low' ELSE 'ok' END AS status
FROM demand
