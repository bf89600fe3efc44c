-- The order topic, decoded. A number counts only if its JSON text is a plain integer that fits.
WITH texts AS (SELECT *, TRY(decode(msg_value)) AS body FROM order_topic),
objects AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS j FROM texts
)
SELECT msg_offset, msg_value, make_timestamp(epoch_us(msg_ts)) AS msg_ts, j IS NOT NULL AS is_object,
       TRY_CAST(regexp_extract(j -> 'id', '^-?\d+$') AS BIGINT) AS order_id,
       TRY_CAST(regexp_extract(j -> 'created_at', '^-?\d+$') AS INTEGER) AS day_number,
       DATE '1970-01-01' + CASE WHEN day_number BETWEEN -719162 AND 2932896 THEN day_number END AS order_date,
       TRY_CAST(regexp_extract(j -> 'product_id', '^-?\d+$') AS BIGINT) AS product_id,
       TRY_CAST(regexp_extract(j -> 'quantity', '^-?\d+$') AS INTEGER) AS quantity
FROM objects
