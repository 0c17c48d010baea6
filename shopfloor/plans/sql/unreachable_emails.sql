-- Accounts whose stored email differs from its lower-cased form.
SELECT id, username, email FROM users WHERE email IS NOT NULL AND email <> lower(email)
