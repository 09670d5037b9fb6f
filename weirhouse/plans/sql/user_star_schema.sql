WITH loaded AS (
    SELECT 1 AS load_number, id, uid, address.country, address.state, address.city FROM raw_users
    UNION ALL
    SELECT 2, id, uid, address.country, address.state, address.city FROM user_records
), users AS (
    SELECT uid, row_number() OVER (ORDER BY min(load_number), uid) AS user_key
    FROM loaded WHERE uid IS NOT NULL GROUP BY uid
), places AS (
    SELECT country, state, city, row_number() OVER (
        ORDER BY min(load_number), country NULLS LAST, state NULLS LAST, city NULLS LAST
    ) AS place_key
    FROM loaded WHERE coalesce(country, state, city) IS NOT NULL GROUP BY country, state, city
)
SELECT load_number, id, coalesce(user_key, 0) AS user_key, coalesce(place_key, 0) AS place_key,
    l.uid, l.country, l.state, l.city
FROM loaded l
LEFT JOIN users u ON l.uid = u.uid
LEFT JOIN places p ON l.country IS NOT DISTINCT FROM p.country
    AND l.state IS NOT DISTINCT FROM p.state AND l.city IS NOT DISTINCT FROM p.city
