WITH counts AS (
    SELECT leaf, if(leaf IN ('lat', 'lng') AND value = '-0.0', '0.0', value) AS value,
        count(*) AS copies
    FROM (
        UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM ({{flat_raw_users}}))
        ON COLUMNS(*) INTO NAME leaf VALUE value
    )
    GROUP BY ALL
)
SELECT path AS field_path, (SELECT count(*) FROM raw_users) AS row_count,
    CAST((SELECT count(*) FROM raw_users) - coalesce(sum(copies), 0) AS BIGINT) AS null_count,
    count(value) AS distinct_count, coalesce(max(copies), 0) AS top_count,
    CAST(max(length(value)) FILTER (declared = 'VARCHAR') AS INTEGER) AS max_length
FROM ({{stored_user_types}}) LEFT JOIN counts ON leaf = string_split(path, '.')[-1]
WHERE declared <> 'STRUCT'
GROUP BY path
