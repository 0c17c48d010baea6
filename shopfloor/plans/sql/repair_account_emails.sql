-- Accounts with the email that sign-in can find, unless another account has it too.
SELECT id, CASE WHEN email IS NOT DISTINCT FROM lower(email) THEN 'unchanged' WHEN shared THEN 'clash' ELSE 'repaired' END AS status,
       CASE WHEN shared THEN email ELSE lower(email) END AS email
FROM (SELECT *, min(id) OVER w < max(id) OVER w AS shared FROM users WINDOW w AS (PARTITION BY lower(email)))
