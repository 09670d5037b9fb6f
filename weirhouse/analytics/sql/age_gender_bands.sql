WITH banded AS (
    SELECT address.country, gender,
        CASE WHEN date_of_birth <= DATE '2025-03-31' THEN least(
            year(age(TIMESTAMP '2025-03-31', CAST(date_of_birth AS TIMESTAMP))) // 10 * 10, 100
        ) END AS band
    FROM raw_users
)
SELECT country, CAST(band AS INTEGER) AS age_band, gender, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY country) AS country_share
FROM banded
GROUP BY country, band, gender
