SELECT country,
    CAST(row_number() OVER (
        PARTITION BY country ORDER BY count(DISTINCT uid) DESC, title
    ) AS INTEGER) AS title_rank,
    title, count(DISTINCT uid) AS user_count
FROM ({{flat_raw_users}})
WHERE uid IS NOT NULL AND country IS NOT NULL AND title IS NOT NULL
GROUP BY country, title
QUALIFY title_rank <= 3
