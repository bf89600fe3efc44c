WITH lines AS (
    SELECT load_id, file_name, line_no, regexp_replace(line_text, '\r$', '') || ',' AS line
    FROM csv_lines WHERE line_no > 1
),
split AS (
    SELECT *, CASE WHEN regexp_full_match(line, '(("([^"]|"")*"|[^",]*),)*') THEN [
                  nullif(CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END, '')
                  FOR raw IN regexp_extract_all(line, '("(?:[^"]|"")*"|[^",]*),', 1)
              ] END AS f
    FROM lines
),
pairs AS (
    SELECT load_id, line_no,
           (SELECT coalesce(max(id), 0) FROM car_orders) + row_number() OVER by_line AS new_order_id,
           TRY_CAST(regexp_extract(o.f[1], '^-?\d+$') AS BIGINT) AS product_id,
           TRY_CAST(regexp_extract(o.f[2], '^-?\d+$') AS INTEGER) AS quantity,
           CASE WHEN o.f[3] >= '0001' THEN TRY_CAST(regexp_extract(o.f[3], '^\d{4}-\d\d-\d\d$') AS DATE) END
               AS created_at,
           (SELECT coalesce(max(id), 0) FROM order_detail) + row_number() OVER by_line AS detail_id,
           TRY_CAST(regexp_extract(d.f[1], '^-?\d+$') AS BIGINT) AS order_id,
           TRY_CAST(regexp_extract(d.f[2], '^-?\d+$') AS BIGINT) AS user_id,
           TRY_CAST(regexp_extract(d.f[3], '^-?\d+$') AS INTEGER) AS total,
           d.f[4] AS payment
    FROM split o JOIN split d USING (load_id, line_no)
    WHERE o.file_name = 'order.csv' AND d.file_name = 'order_detail.csv'
    WINDOW by_line AS (ORDER BY load_id, line_no)
),
judged AS (
    SELECT *, CASE
        WHEN product_id IS NULL OR quantity IS NULL OR created_at IS NULL OR order_id IS NULL
             OR user_id IS NULL OR total IS NULL OR payment IS NULL THEN 'malformed'
        WHEN user_id NOT IN (SELECT id FROM users) THEN 'unknown_user'
        WHEN order_id NOT IN (SELECT id FROM car_orders)
             AND NOT EXISTS (SELECT 1 FROM pairs q WHERE q.load_id = p.load_id AND q.new_order_id = p.order_id)
            THEN 'unknown_order'
        ELSE 'ok' END AS status
    FROM pairs p
)
SELECT *, bool_and(status = 'ok') OVER (PARTITION BY load_id) AS loaded FROM judged
