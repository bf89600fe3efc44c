-- Every delivery of a change to the shop's database, with the fields of all six tables read from its image.
WITH images AS (
    SELECT *, CASE WHEN op = 'd' THEN before_row ELSE after_row END AS image
    FROM change_log WHERE source_db = 'myCompany'
),
objects AS (
    SELECT *, CASE WHEN json_valid(image) AND regexp_matches(image, '^\s*\{') THEN image END AS j FROM images
)
SELECT log_pos, source_table, op, make_timestamp(epoch_us(changed_at)) AS changed_at, before_row, after_row,
       j IS NOT NULL AS is_object,
       TRY_CAST(regexp_extract(j -> 'id', '^-?\d+$') AS BIGINT) AS id,
       TRY_CAST(regexp_extract(j -> 'inventory_id', '^-?\d+$') AS BIGINT) AS inventory_id,
       TRY_CAST(regexp_extract(j -> 'product_id', '^-?\d+$') AS BIGINT) AS product_id,
       TRY_CAST(regexp_extract(j -> 'order_id', '^-?\d+$') AS BIGINT) AS order_id,
       TRY_CAST(regexp_extract(j -> 'user_id', '^-?\d+$') AS BIGINT) AS user_id,
       TRY_CAST(regexp_extract(j -> 'quantity', '^-?\d+$') AS INTEGER) AS quantity,
       TRY_CAST(regexp_extract(j -> 'total', '^-?\d+$') AS INTEGER) AS total,
       TRY_CAST(regexp_extract(j -> 'model_year', '^-?\d+$') AS INTEGER) AS model_year,
       TRY_CAST(regexp_extract(j -> 'created_at', '^-?\d+$') AS INTEGER) AS day_number,
       DATE '1970-01-01' + CASE WHEN day_number BETWEEN -719162 AND 2932896 THEN day_number END AS created_at,
       j ->> 'category' AS category, j ->> 'make' AS make, j ->> 'model' AS model, j ->> 'payment' AS payment,
       j ->> 'email' AS email, j ->> 'firstname' AS firstname, j ->> 'lastname' AS lastname,
       j ->> 'username' AS username, j ->> 'address' AS address, j ->> 'city' AS city,
       j ->> 'country' AS country, j ->> 'postcode' AS postcode
FROM objects
