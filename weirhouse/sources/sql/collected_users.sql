-- The fields of every record in the first successful response to each request.
WITH deciding AS (
    SELECT records FROM ({{judged_responses}}) JOIN api_requests USING (request_id)
    WHERE successful
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY attempt, response_id) = 1
)
SELECT {{user_fields}} FROM (SELECT unnest(records) AS doc FROM deciding)
