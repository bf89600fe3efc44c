WITH lines AS (
    SELECT load_id, line_no,
           TRY_CAST(trim(regexp_extract(line_text, '^(-?\d+|"-?\d+")(,|\r?$)', 1), '"') AS INTEGER) AS quantity
    FROM csv_lines WHERE file_name = 'inventory.csv' AND line_no > 1
)
SELECT load_id, line_no,
       CASE WHEN quantity IS NOT NULL THEN
           (SELECT coalesce(max(id), 0) FROM inventory) + count(quantity) OVER (ORDER BY load_id, line_no)
       END AS id,
       quantity
FROM lines
