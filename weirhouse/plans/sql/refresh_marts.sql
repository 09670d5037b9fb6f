SELECT address.country, count(*) AS count_by_country, count(*) AS staging_rows,
    count(*) AS dim_rows, count(DISTINCT uid) AS dim_uids
FROM raw_users
GROUP BY ALL
