SELECT id, count(*) AS row_count, count(DISTINCT uid) AS distinct_uids, min(uid) AS first_uid
FROM raw_users
WHERE id IS NOT NULL AND uid IS NOT NULL
GROUP BY id
HAVING distinct_uids > 1
