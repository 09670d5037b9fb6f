WITH delivered AS (
    SELECT request_id, first(len(records) ORDER BY attempt, response_id) AS records
    FROM ({{judged_responses}})
    WHERE successful
    GROUP BY request_id
), calls AS (
    SELECT collector, coalesce(records, 0) AS records,
        TRY_CAST(regexp_extract(url, '[?&]count=([0-9]+)(&|#|$)', 1) AS INTEGER) AS number,
        CASE WHEN number BETWEEN 1 AND 100000 THEN number END AS asked
    FROM api_requests LEFT JOIN delivered USING (request_id)
    WHERE regexp_matches(url, '[?&]count=')
)
SELECT collector, count(*) AS calls, count(*) - count(asked) AS invalid_calls,
    count(*) FILTER (records < asked) AS short_calls,
    CAST(coalesce(sum(asked), 0) AS BIGINT) AS records_asked,
    CAST(sum(records) AS BIGINT) AS records_delivered
FROM calls
GROUP BY collector
