-- Per distinct request, whether its username and its email are taken (null when not supplied).
WITH req AS (SELECT DISTINCT request_id, username, email, requested_at FROM key_checks),
answered AS (
  SELECT request_id,
         CASE WHEN coalesce(username, '') = '' THEN NULL ELSE username IN (SELECT username FROM users) END AS username,
         CASE WHEN coalesce(email, '') = '' THEN NULL ELSE email IN (SELECT email FROM users) END AS email,
         requested_at
  FROM req
)
SELECT request_id, username, email FROM answered
