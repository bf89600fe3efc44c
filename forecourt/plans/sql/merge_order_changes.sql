-- with: deciding_changes
WITH changed AS (SELECT * FROM deciding_changes WHERE source_table = 'Orders')
SELECT id, created_at, product_id, quantity, NULL::BIGINT AS log_pos FROM car_orders ANTI JOIN changed USING (id)
UNION ALL
SELECT id, created_at, product_id, quantity, log_pos FROM changed WHERE op <> 'd'
