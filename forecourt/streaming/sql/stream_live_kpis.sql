-- with: message_pairs
WITH slots AS (
    SELECT time_bucket(INTERVAL 15 SECOND, paired_at) AS slot_start, view_date,
           coalesce(sum(quantity), 0) AS units, coalesce(sum(total), 0) AS amount
    FROM message_pairs GROUP BY ALL
)
SELECT slot_start, view_date, (sum(units) OVER so_far)::BIGINT AS sold, (sum(amount) OVER so_far)::BIGINT AS revenue
FROM slots
WINDOW so_far AS (PARTITION BY view_date ORDER BY slot_start)
