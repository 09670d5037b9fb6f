WITH marked AS (
    SELECT uid, address.country,
        uid IN (SELECT try(decode(msg_key)) FROM user_messages WHERE msg_value IS NULL) AS erased
    FROM raw_users
)
SELECT country, count(*) AS rows_before, count(*) FILTER (erased) AS rows_erased,
    count(DISTINCT uid) FILTER (erased) AS users_erased,
    count(*) FILTER (erased IS NOT TRUE) AS count_by_country
FROM marked
GROUP BY ALL
