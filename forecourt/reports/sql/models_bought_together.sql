-- with: sale_lines
WITH owned AS (
    SELECT DISTINCT user_id, make, model
    FROM sale_lines JOIN products p ON p.id = product_id
    WHERE make IS NOT NULL AND model IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY make, model) AS owners FROM owned)
SELECT a.make AS make_a, a.model AS model_a, b.make AS make_b, b.model AS model_b, count(*) AS buyers_both,
       a.owners AS buyers_a, b.owners AS buyers_b,
       count(*) * (SELECT count(DISTINCT user_id) FROM owned) / (a.owners * b.owners) AS lift
FROM counted a JOIN counted b ON a.user_id = b.user_id AND (a.make, a.model) < (b.make, b.model)
GROUP BY a.make, a.model, b.make, b.model, a.owners, b.owners
HAVING count(*) >= 3
