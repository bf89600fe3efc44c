-- with: shop_changes
WITH states AS (
    SELECT id, NULL::BIGINT AS log_pos, NULL::TIMESTAMP AS changed_at, true AS is_live,
           make, model, category, model_year, inventory_id
    FROM products
    UNION
    SELECT id, log_pos, changed_at, op <> 'd', make, model, category, model_year, inventory_id
    FROM shop_changes WHERE source_table = 'Products' AND id IS NOT NULL
),
labelled AS (
    SELECT *, CASE WHEN is_live THEN json_array(make, model, category, model_year, inventory_id) END AS labels
    FROM states
),
turns AS (
    SELECT * FROM labelled
    QUALIFY labels IS DISTINCT FROM lag(labels) OVER (PARTITION BY id ORDER BY log_pos NULLS FIRST)
)
SELECT id AS product_id, (count_if(is_live) OVER history)::INTEGER AS version_no, make, model, category,
       model_year, inventory_id, changed_at AS valid_from, lead(changed_at) OVER history AS valid_to
FROM turns
WINDOW history AS (PARTITION BY id ORDER BY log_pos NULLS FIRST)
QUALIFY is_live
