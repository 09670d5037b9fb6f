-- Distinct responses, whether each is successful, and its records.
SELECT *,
    coalesce(http_status < 400 AND json_valid(body), false) AS successful,
    CASE
        WHEN NOT successful THEN []
        WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]')
        WHEN len(json_keys(body)) > 0 THEN [json(body)]
        ELSE []
    END AS records
FROM (SELECT DISTINCT * FROM api_responses)
