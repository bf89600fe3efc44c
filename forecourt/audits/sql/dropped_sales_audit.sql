WITH lines AS (
    SELECT coalesce(o.id, d.order_id) AS order_id, d.id AS detail_id, o.created_at AS order_date, d.total,
           o.product_id, d.user_id,
           CASE WHEN o.id IS NULL THEN 'no_order' WHEN d.id IS NULL THEN 'no_detail'
                WHEN o.created_at IS NULL THEN 'no_date' END AS shared_reason
    FROM car_orders o FULL JOIN order_detail d ON d.order_id = o.id
),
judged AS (
    SELECT order_id, detail_id, order_date, total,
           coalesce(shared_reason, CASE WHEN p.id IS NULL THEN 'no_product' WHEN i.id IS NULL THEN 'no_inventory' END)
               AS product_view_reason,
           coalesce(shared_reason, CASE WHEN u.id IS NULL THEN 'no_user' WHEN f.user_id IS NULL THEN 'no_profile' END)
               AS user_view_reason
    FROM lines l
    LEFT JOIN products p ON p.id = l.product_id
    LEFT JOIN inventory i ON i.id = p.inventory_id
    LEFT JOIN users u ON u.id = l.user_id
    LEFT JOIN (SELECT DISTINCT user_id FROM user_detail) f ON f.user_id = l.user_id
)
SELECT * FROM judged WHERE coalesce(product_view_reason, user_view_reason) IS NOT NULL
