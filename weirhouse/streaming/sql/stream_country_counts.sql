SELECT country, count(*) AS count_by_country
FROM ({{parsed_users}})
WHERE topic = 'dev_api_data'
GROUP BY ALL
