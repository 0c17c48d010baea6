-- Usernames and emails shared by two or more accounts once surrounding space and case are ignored.
WITH k AS (
  SELECT 'username' AS kind, lower(regexp_replace(username, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS norm, id, username AS key
  FROM users WHERE username IS NOT NULL
  UNION ALL
  SELECT 'email' AS kind, lower(regexp_replace(email, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS norm, id, email AS key
  FROM users WHERE email IS NOT NULL
)
SELECT kind, norm, list(id ORDER BY id) AS ids, count(*) > count(DISTINCT key) AS exact
FROM k GROUP BY kind, norm HAVING count(*) >= 2
