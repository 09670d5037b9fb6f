WITH stored AS (
    SELECT {{dimension_columns}} FROM ({{flat_raw_users}})
), batch AS (
    SELECT DISTINCT {{dimension_columns}} FROM ({{flat_user_records}}) WHERE uid IS NOT NULL
)
SELECT *, 'kept' AS origin FROM stored ANTI JOIN batch USING (uid)
UNION ALL
SELECT *, CASE WHEN uid IN (SELECT uid FROM stored) THEN 'updated' ELSE 'inserted' END FROM batch
