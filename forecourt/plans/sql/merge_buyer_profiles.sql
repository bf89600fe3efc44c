-- with: deciding_changes
WITH changed_users AS (SELECT * FROM deciding_changes WHERE source_table = 'Users'),
changed_profiles AS (SELECT * FROM deciding_changes WHERE source_table = 'User_detail'),
people AS (
    SELECT id, email, firstname, lastname FROM users ANTI JOIN changed_users USING (id)
    UNION ALL
    SELECT id, email, firstname, lastname FROM changed_users WHERE op <> 'd'
),
profiles AS (
    SELECT id, user_id, city, country FROM user_detail ANTI JOIN changed_profiles USING (id)
    UNION ALL
    SELECT id, user_id, city, country FROM changed_profiles WHERE op <> 'd'
)
SELECT u.id AS user_id, email, firstname || ' ' || lastname AS fullname, p.id AS profile_id, city, country
FROM people u LEFT JOIN profiles p ON p.user_id = u.id
QUALIFY row_number() OVER (PARTITION BY u.id ORDER BY p.id DESC) = 1
