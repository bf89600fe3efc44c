-- with: shop_changes, stock_levels
WITH pairs AS (
    SELECT greatest(o.log_pos, d.log_pos) AS log_pos,
           CAST(CASE WHEN o.log_pos > d.log_pos THEN o.changed_at ELSE d.changed_at END AS DATE) AS view_date,
           o.product_id, p.inventory_id, o.quantity, d.total
    FROM shop_changes o JOIN shop_changes d ON d.order_id = o.id JOIN products p ON p.id = o.product_id
    WHERE o.source_table = 'Orders' AND d.source_table = 'Order_detail' AND o.op <> 'd' AND d.op <> 'd'
)
SELECT view_date, product_id, stock AS inv_quantity, coalesce(sum(quantity), 0)::BIGINT AS sold,
       coalesce(sum(total), 0)::BIGINT AS revenue, stock - sold AS leftover
FROM pairs p ASOF JOIN stock_levels s ON s.inventory_id = p.inventory_id AND p.log_pos > s.since
WHERE is_live
GROUP BY view_date, product_id, stock
