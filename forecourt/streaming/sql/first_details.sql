-- The earliest message of each detail.
-- with: detail_messages
SELECT * FROM detail_messages WHERE detail_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY detail_id ORDER BY msg_ts, msg_offset) = 1
