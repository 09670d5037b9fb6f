SELECT nullif(trim(regexp_replace(lower(nfc_normalize(country)), '[ \t\r\n]+', ' ', 'g'), ' '), '')
        AS country_key,
    first(country ORDER BY copies DESC, country) FILTER (country IS NOT NULL) AS usual_spelling,
    count(country) AS spellings, CAST(sum(copies) AS BIGINT) AS row_count
FROM (SELECT address.country, count(*) AS copies FROM raw_users GROUP BY ALL)
GROUP BY ALL
