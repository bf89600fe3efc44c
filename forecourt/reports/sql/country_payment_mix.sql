-- with: sale_lines, newest_profiles
WITH mix AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, country, payment, count(*) AS details,
           sum(total)::BIGINT AS revenue
    FROM sale_lines LEFT JOIN newest_profiles USING (user_id)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, details / sum(details) OVER (PARTITION BY order_month, country) AS share FROM mix
