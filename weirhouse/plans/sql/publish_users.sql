SELECT 16 AS field_count, CAST(to_json(user_records) AS VARCHAR) AS msg_json,
    unnest(user_records, recursive := true)
FROM user_records
