SELECT uid, username, email, first_name || '.' || lower(last_name) AS derived_username,
    derived_username || '@example.com' AS derived_email
FROM user_records
WHERE username IS DISTINCT FROM derived_username OR email IS DISTINCT FROM derived_email
