SELECT country, count(*) AS user_count, count(*) FILTER (status = 'Active') AS active_users
FROM ({{latest_users}})
GROUP BY ALL
