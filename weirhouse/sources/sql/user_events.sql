-- Updates and deletions.
SELECT * REPLACE (coalesce(uid, key_text) AS uid), msg_value IS NULL AS deleted
FROM ({{parsed_users}})
WHERE uid IS NOT NULL OR (msg_value IS NULL AND key_text IS NOT NULL)
