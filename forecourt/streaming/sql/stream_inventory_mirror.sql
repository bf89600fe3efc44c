-- with: deciding_changes
WITH changed AS (SELECT * FROM deciding_changes WHERE source_table = 'Inventory')
SELECT id, quantity, NULL::BIGINT AS log_pos FROM inventory ANTI JOIN changed USING (id)
UNION ALL
SELECT id, quantity, log_pos FROM changed WHERE op <> 'd'
