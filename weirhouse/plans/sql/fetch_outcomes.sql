WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY attempt, response_id) AS n
    FROM ({{judged_responses}})
), deciding AS (
    SELECT * FROM numbered
    WINDOW request AS (PARTITION BY request_id)
    QUALIFY n = coalesce(min(n) FILTER (successful) OVER request, max(n) OVER request)
)
SELECT request_id, url, CAST(coalesce(n, 0) AS INTEGER) AS attempts, http_status,
    CASE
        WHEN n IS NULL THEN 'no_response'
        WHEN http_status IS NULL THEN 'no_answer'
        WHEN http_status >= 400 THEN 'http_error'
        WHEN NOT successful THEN 'bad_json'
        WHEN len(records) = 0 THEN 'empty'
        ELSE 'ok'
    END AS outcome,
    CAST(coalesce(len(records), 0) AS INTEGER) AS record_count
FROM api_requests LEFT JOIN deciding USING (request_id)
