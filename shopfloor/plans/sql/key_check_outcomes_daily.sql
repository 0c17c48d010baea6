-- Daily counts of taken, free and missing username and email answers.
WITH req AS (SELECT DISTINCT request_id, username, email, requested_at FROM key_checks),
answered AS (
  SELECT request_id,
         CASE WHEN coalesce(username, '') = '' THEN NULL ELSE username IN (SELECT username FROM users) END AS username,
         CASE WHEN coalesce(email, '') = '' THEN NULL ELSE email IN (SELECT email FROM users) END AS email,
         requested_at
  FROM req
)
SELECT CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS requests,
       count(*) FILTER (WHERE username) AS username_taken, count(*) FILTER (WHERE NOT username) AS username_free,
       count(*) FILTER (WHERE username IS NULL) AS username_missing,
       count(*) FILTER (WHERE email) AS email_taken, count(*) FILTER (WHERE NOT email) AS email_free,
       count(*) FILTER (WHERE email IS NULL) AS email_missing
FROM answered GROUP BY ALL
