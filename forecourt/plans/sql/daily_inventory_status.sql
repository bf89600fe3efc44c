-- with: message_pairs
WITH stock AS (
    SELECT view_date, product_id, make, model, category, coalesce(sum(quantity), 0)::BIGINT AS sold,
           inv_quantity - sold AS leftover
    FROM message_pairs
    WHERE make IS NOT NULL AND model IS NOT NULL AND category IS NOT NULL AND inv_quantity IS NOT NULL
    GROUP BY view_date, product_id, make, model, category, inv_quantity
)
SELECT view_date, row_number() OVER (PARTITION BY view_date ORDER BY leftover, product_id) AS row_no,
       product_id, make, model, category, sold, leftover
FROM stock
