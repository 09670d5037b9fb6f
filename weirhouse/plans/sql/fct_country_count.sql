SELECT country, count(*) AS count_by_country FROM ({{flat_raw_users}}) GROUP BY ALL
