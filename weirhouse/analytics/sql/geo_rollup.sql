SELECT CASE grouping(country, state, city)
        WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'total'
    END AS geo_level,
    country, state, city, count(*) AS row_count, count(DISTINCT uid) AS distinct_users
FROM ({{flat_raw_users}})
GROUP BY ROLLUP (country, state, city)
