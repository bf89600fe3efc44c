-- with: sale_lines
WITH lines AS (
    SELECT *, CAST(date_trunc('month', min(order_date) OVER (PARTITION BY user_id)) AS DATE) AS cohort_month
    FROM sale_lines WHERE order_date IS NOT NULL
),
sizes AS (SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM lines GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INTEGER AS months_since,
       count(DISTINCT user_id) AS active_buyers, cohort_size, active_buyers / cohort_size AS retention,
       sum(total)::BIGINT AS revenue
FROM lines JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
