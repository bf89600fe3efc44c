-- The profile with the highest id of each user.
SELECT user_id, country FROM user_detail WHERE user_id IS NOT NULL
QUALIFY id = max(id) OVER (PARTITION BY user_id)
