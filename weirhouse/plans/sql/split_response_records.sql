WITH records AS (
    SELECT response_id, unnest(range(len(records))) AS n, unnest(records) AS sent
    FROM ({{judged_responses}})
)
SELECT response_id, CAST(n AS INTEGER) AS record_index, {{json_kind}} AS record_kind,
    CASE WHEN record_kind = 'object' THEN CAST(len(json_keys(sent)) AS INTEGER) END AS field_count,
    sent ->> '$.uid' AS uid, CAST(sent AS VARCHAR) AS record_json
FROM records
