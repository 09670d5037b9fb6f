-- Whether the JSON value sent does not fit the type declared.
coalesce(json_type(sent) <> 'NULL' AND NOT CASE declared
    WHEN 'INTEGER' THEN json_type(sent) LIKE '%INT' AND TRY_CAST(sent AS INTEGER) IS NOT NULL
    WHEN 'BIGINT' THEN json_type(sent) LIKE '%INT' AND TRY_CAST(sent AS BIGINT) IS NOT NULL
    WHEN 'DOUBLE' THEN json_type(sent) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    WHEN 'DATE' THEN regexp_full_match(sent ->> '$', '\d{4}-\d\d-\d\d')
        AND TRY_CAST(sent ->> '$' AS DATE) IS NOT NULL
    WHEN 'STRUCT' THEN json_type(sent) = 'OBJECT'
    ELSE true
END, false)
