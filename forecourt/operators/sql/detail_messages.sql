-- The detail topic, decoded. A number counts only if its JSON text is a plain integer that fits.
WITH texts AS (SELECT *, TRY(decode(msg_value)) AS body FROM detail_topic),
objects AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS j FROM texts
)
SELECT msg_offset, msg_value, make_timestamp(epoch_us(msg_ts)) AS msg_ts, j IS NOT NULL AS is_object,
       TRY_CAST(regexp_extract(j -> 'id', '^-?\d+$') AS BIGINT) AS detail_id,
       TRY_CAST(regexp_extract(j -> 'order_id', '^-?\d+$') AS BIGINT) AS order_id,
       j ->> 'payment' AS payment,
       TRY_CAST(regexp_extract(j -> 'total', '^-?\d+$') AS INTEGER) AS total,
       TRY_CAST(regexp_extract(j -> 'user_id', '^-?\d+$') AS BIGINT) AS user_id
FROM objects
