-- with: shop_changes
SELECT 'dbserver1.myCompany.' || source_table AS topic, log_pos, id AS row_id, after_row AS msg_value,
       changed_at AS msg_ts
FROM shop_changes
WHERE op <> 'd' AND is_object
