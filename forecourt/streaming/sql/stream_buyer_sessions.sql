-- with: first_details
WITH pauses AS (
    SELECT *, coalesce(msg_ts > lag(msg_ts) OVER (PARTITION BY user_id ORDER BY msg_ts) + INTERVAL 30 MINUTE, true)
                  AS is_start
    FROM first_details WHERE user_id IS NOT NULL
),
numbered AS (SELECT *, count_if(is_start) OVER (PARTITION BY user_id ORDER BY msg_ts) AS session_no FROM pauses)
SELECT user_id, min(msg_ts) AS started_at, max(msg_ts) AS ended_at, count(*) AS details,
       coalesce(sum(total), 0)::BIGINT AS revenue
FROM numbered
GROUP BY user_id, session_no
