-- with: detail_messages
SELECT msg_offset, detail_id, order_id, payment, total, user_id FROM detail_messages
