-- The users that have a profile.
-- with: newest_profiles
SELECT user_id, firstname || ' ' || lastname AS fullname, country
FROM users JOIN newest_profiles ON user_id = users.id
