WITH stored AS (
    SELECT DISTINCT {{dimension_columns}} FROM ({{flat_raw_users}})
), source AS (
    SELECT DISTINCT {{dimension_columns}} FROM ({{flat_user_records}})
), counts AS (
    SELECT uid, count(*) FILTER (side = 'stored') AS stored_versions,
        count(*) FILTER (side = 'source') AS source_versions,
        count(*) FILTER (side = 'both') AS shared_versions
    FROM (
        SELECT uid, 'stored' AS side FROM stored
        UNION ALL
        SELECT uid, 'source' FROM source
        UNION ALL
        SELECT uid, 'both' FROM (SELECT * FROM stored INTERSECT SELECT * FROM source)
    )
    WHERE uid IS NOT NULL
    GROUP BY uid
)
SELECT *, CASE
    WHEN source_versions = 0 THEN 'only_stored'
    WHEN stored_versions = 0 THEN 'only_source'
    WHEN stored_versions = shared_versions AND source_versions = shared_versions THEN 'same'
    ELSE 'different'
END AS verdict
FROM counts
