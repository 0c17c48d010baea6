-- Every attempt starts a span; its different passwords are counted one span at a time.
WITH attempts AS (
  SELECT DISTINCT request_id, username, email, password, requested_at FROM logins WHERE coalesce(password, '') <> ''
), named AS (
  SELECT a.request_id, a.password, a.requested_at AS t, min(u.id) AS id
  FROM attempts a JOIN users u
    ON CASE WHEN coalesce(a.email, '') <> '' THEN u.email = lower(a.email) ELSE a.username <> '' AND u.username = a.username END
  GROUP BY ALL
), spans AS (
  SELECT s.id, s.t, count(DISTINCT a.password) AS passwords
  FROM (SELECT DISTINCT id, t FROM named) s JOIN named a ON a.id = s.id AND a.t >= s.t AND a.t < s.t + INTERVAL 24 HOUR
  GROUP BY ALL
), peaks AS (
  SELECT id, passwords AS peak_passwords, t AS peak_start FROM spans
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY passwords DESC, t) = 1
)
SELECT id, username, attempts, peak_passwords, peak_start
FROM peaks JOIN (SELECT id, count(*) AS attempts FROM named GROUP BY id) USING (id) JOIN users USING (id)
