WITH faults AS (
    SELECT message_id, uid, id, date_of_birth,
        CASE WHEN id IS NULL THEN doc ->> '$.id' END AS bad_id,
        CASE WHEN date_of_birth IS NULL THEN doc ->> '$.date_of_birth' END AS bad_date,
        CASE WHEN regexp_full_match(bad_id, '[0-9]{1,9}')
            THEN CAST(bad_id AS INTEGER) END AS new_id,
        CASE WHEN regexp_full_match(bad_date, '\d\d/\d\d/\d{4}')
            THEN CAST(try_strptime(bad_date, '%d/%m/%Y') AS DATE) END AS new_date
    FROM ({{parsed_users}})
)
SELECT message_id, uid, coalesce(id, new_id) AS id,
    coalesce(date_of_birth, new_date) AS date_of_birth,
    (bad_id IS NULL OR new_id IS NOT NULL) AND (bad_date IS NULL OR new_date IS NOT NULL)
        AS repaired
FROM faults
WHERE bad_id IS NOT NULL OR bad_date IS NOT NULL
