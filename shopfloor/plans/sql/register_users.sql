-- Registration requests judged as one batch: status and the id given to accepted accounts.
WITH req AS (SELECT DISTINCT request_id, username, email, password, name, requested_at FROM signups),
a AS (SELECT *, NOT (coalesce(username, '') <> '' AND coalesce(email, '') <> '' AND coalesce(password, '') <> '') AS missing FROM req),
b AS (SELECT *, NOT missing AND coalesce(username IN (SELECT username FROM users) OR email IN (SELECT email FROM users), false) AS ex FROM a),
c AS (
  SELECT *, NOT missing AND NOT ex AND coalesce(request_id > min(CASE WHEN NOT missing AND NOT ex THEN request_id END)
            OVER (PARTITION BY username), false) AS dup_u FROM b
), d AS (
  SELECT *, NOT missing AND NOT ex AND NOT dup_u AND coalesce(request_id > min(CASE WHEN NOT missing AND NOT ex AND NOT dup_u THEN request_id END)
            OVER (PARTITION BY email), false) AS dup_e FROM c
), judged AS (
  SELECT *, CASE WHEN missing THEN 'missing_required' WHEN ex THEN 'exists' WHEN dup_u OR dup_e THEN 'duplicate_in_batch'
                 ELSE 'accepted' END AS status FROM d
), registered AS (
  SELECT request_id, status,
         CASE WHEN status = 'accepted' THEN (SELECT coalesce(max(id), 0) FROM users)
              + row_number() OVER (PARTITION BY status = 'accepted' ORDER BY request_id) END AS id,
         username, email, password, name.first AS first_name, name.middle AS middle_name, name.last AS last_name,
         requested_at
  FROM judged
)
SELECT request_id, status, id, username, email, password, first_name, middle_name, last_name FROM registered
