-- with: deciding_changes, merge_order_changes
WITH changed AS (SELECT * FROM deciding_changes WHERE source_table = 'Order_detail'),
payments AS (
    SELECT order_id, total FROM order_detail ANTI JOIN changed USING (id)
    UNION ALL
    SELECT order_id, total FROM changed WHERE op <> 'd'
)
SELECT created_at, product_id, count(*) AS details, coalesce(sum(quantity), 0)::BIGINT AS sold,
       coalesce(sum(total), 0)::BIGINT AS revenue
FROM merge_order_changes o JOIN payments d ON d.order_id = o.id
WHERE created_at IS NOT NULL AND product_id IS NOT NULL
GROUP BY ALL
