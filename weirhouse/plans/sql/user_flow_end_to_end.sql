SELECT country, count(*) AS count_by_country, count(*) AS dim_rows, count(DISTINCT uid) AS dim_uids
FROM ({{collected_users}})
GROUP BY ALL
