WITH failing AS (
    SELECT count(*) FILTER (id IS NULL) AS id_not_null,
        count(*) FILTER (uid IS NULL) AS uid_not_null,
        count(*) FILTER (address.country IS NULL) AS country_not_null,
        count(*) FILTER (copies > 1) AS uid_unique,
        count(*) FILTER (NOT regexp_full_match(
            uid, '[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}'
        )) AS uid_format,
        count(*) FILTER (id NOT BETWEEN 1000 AND 9999) AS id_range,
        count(*) FILTER (gender NOT IN ('Male', 'Female', 'Non-binary')) AS gender_values,
        count(*) FILTER (date_of_birth > DATE '2025-03-31') AS birth_not_future
    FROM (SELECT *, count(uid) OVER (PARTITION BY uid) AS copies FROM raw_users)
)
SELECT *, failing_rows = 0 AS passed
FROM (UNPIVOT failing ON COLUMNS(*) INTO NAME test_name VALUE failing_rows)
