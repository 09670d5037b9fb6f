SELECT country, count(*) FILTER (NOT added) AS count_before, count(*) FILTER (added) AS count_added,
    count(*) AS count_by_country, count(*) AS dim_rows
FROM (
    SELECT address.country, false AS added FROM raw_users
    UNION ALL
    SELECT country, true FROM ({{parsed_users}}) WHERE topic = 'dev_api_data'
)
GROUP BY ALL
