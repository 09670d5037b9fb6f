WITH stored AS (
    SELECT uid, count(*) AS copies, list(DISTINCT [address.country]) AS countries
    FROM raw_users
    GROUP BY ALL
)
SELECT message_id, uid, country, coalesce(copies, 0) AS stored_rows,
    CASE
        WHEN copies IS NULL THEN 'new_user'
        WHEN list_contains(countries, [country]) THEN 'known'
        ELSE 'new_country'
    END AS verdict
FROM ({{parsed_users}}) LEFT JOIN stored USING (uid)
WHERE uid IS NOT NULL
