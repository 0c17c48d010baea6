-- Daily counts of sign-in outcomes.
WITH req AS (SELECT DISTINCT request_id, username, email, requested_at FROM logins),
kinds AS (
  SELECT request_id, requested_at,
         CASE WHEN coalesce(email, '') <> '' THEN 'email' WHEN coalesce(username, '') <> '' THEN 'username' END AS kind,
         CASE WHEN coalesce(email, '') <> '' THEN lower(email) WHEN coalesce(username, '') <> '' THEN username END AS key
  FROM req
), hits AS (
  SELECT k.request_id, k.requested_at, k.kind, min(u.id) AS id
  FROM kinds k LEFT JOIN users u ON (k.kind = 'email' AND u.email = k.key) OR (k.kind = 'username' AND u.username = k.key)
  GROUP BY ALL
), resolved AS (
  SELECT h.request_id, CASE WHEN h.kind IS NULL THEN 'invalid' WHEN h.id IS NOT NULL THEN 'matched' ELSE 'not_found' END AS status,
         h.id, u.username, h.requested_at
  FROM hits h LEFT JOIN users u ON u.id = h.id
)
SELECT CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day, status, count(*) AS requests FROM resolved GROUP BY ALL
