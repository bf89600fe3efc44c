-- with: order_messages, detail_messages
WITH messages AS (
    SELECT 'order_topic' AS topic, msg_offset, msg_value, is_object,
           CASE WHEN order_id IS NULL THEN 'id' WHEN product_id IS NULL THEN 'product_id'
                WHEN quantity IS NULL THEN 'quantity' END AS faulty_field
    FROM order_messages
    UNION ALL
    SELECT 'detail_topic', msg_offset, msg_value, is_object,
           CASE WHEN detail_id IS NULL THEN 'id' WHEN order_id IS NULL THEN 'order_id'
                WHEN payment IS NULL THEN 'payment' WHEN total IS NULL THEN 'total'
                WHEN user_id IS NULL THEN 'user_id' END
    FROM detail_messages
)
SELECT topic, msg_offset,
       CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
            WHEN NOT is_object THEN 'not_object' ELSE 'bad_field' END AS reason,
       CASE WHEN is_object THEN faulty_field END AS field_name
FROM messages
WHERE faulty_field IS NOT NULL
