-- with: first_details, buyers
SELECT CAST(msg_ts AS DATE) AS view_date, user_id, fullname, country, count(*) AS details,
       coalesce(sum(total), 0)::BIGINT AS revenue
FROM first_details JOIN buyers USING (user_id)
GROUP BY ALL
