-- with: stock_levels, shop_changes
WITH times AS (SELECT DISTINCT log_pos AS since, changed_at FROM shop_changes),
turns AS (
    SELECT inventory_id, since, changed_at, (stock <= 0) IS TRUE AS is_out
    FROM stock_levels LEFT JOIN times USING (since)
    QUALIFY is_out <> lag(is_out, 1, false) OVER (PARTITION BY inventory_id ORDER BY since)
)
SELECT inventory_id, (count_if(is_out) OVER history)::INTEGER AS period_no, changed_at AS started_at,
       lead(changed_at) OVER history AS ended_at,
       date_diff('second', changed_at, lead(changed_at) OVER history) AS seconds_out
FROM turns
WINDOW history AS (PARTITION BY inventory_id ORDER BY since)
QUALIFY is_out
