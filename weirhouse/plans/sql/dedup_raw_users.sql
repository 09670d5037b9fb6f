WITH versions AS (
    SELECT version, count(*) AS copies
    FROM (SELECT {{dimension_columns}} FROM ({{flat_raw_users}}) WHERE uid IS NOT NULL) AS version
    GROUP BY ALL
)
SELECT unnest(version),
    CAST(sum(copies) OVER (PARTITION BY version.uid) AS BIGINT) AS source_rows,
    count(*) OVER (PARTITION BY version.uid) AS versions
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY version.uid
    ORDER BY len([kind FOR kind IN json_type(to_json(version), '$.*') IF kind = 'NULL']),
        copies DESC, version
) = 1
