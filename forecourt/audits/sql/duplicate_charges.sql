SELECT id AS detail_id, min(id) OVER copies AS original_id, (row_number() OVER copies)::INTEGER AS copy_no,
       order_id, user_id, payment, total
FROM order_detail
WINDOW copies AS (PARTITION BY order_id, user_id, payment, total ORDER BY id)
QUALIFY copy_no > 1
