-- with: shop_changes, stocked_products
WITH messages AS (
    SELECT *, row_number() OVER (PARTITION BY source_table, msg_partition ORDER BY log_pos) - 1 AS msg_offset
    FROM (SELECT *, coalesce((id % 4 + 4) % 4, 0)::INTEGER AS msg_partition FROM shop_changes)
    WHERE op <> 'd' AND is_object
)
SELECT o.msg_partition AS order_partition, o.msg_offset AS order_offset,
       d.msg_partition AS detail_partition, d.msg_offset AS detail_offset,
       d.order_id, o.product_id, o.quantity, d.payment, d.total, greatest(o.changed_at, d.changed_at)::DATE AS view_date
FROM messages o JOIN messages d ON d.order_id = o.id JOIN stocked_products p ON p.product_id = o.product_id
WHERE o.source_table = 'Orders' AND d.source_table = 'Order_detail'
