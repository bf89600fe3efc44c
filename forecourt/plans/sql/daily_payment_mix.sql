-- with: speed_rows
SELECT view_date, payment, count(*) AS view_rows, sum(pair_count)::BIGINT AS pair_count,
       count(*) / sum(count(*)) OVER (PARTITION BY view_date) AS share
FROM speed_rows
WHERE payment IS NOT NULL
GROUP BY view_date, payment
