WITH calls AS (
    SELECT collector, CAST(make_timestamp(epoch_us(requested_at)) AS DATE) AS request_date,
        bool_or(successful) AS successful, count(response_id) AS responses,
        list(elapsed_ms) FILTER (elapsed_ms IS NOT NULL) AS times
    FROM api_requests LEFT JOIN ({{judged_responses}}) USING (request_id)
    GROUP BY request_id, collector, requested_at
), days AS (
    SELECT collector, request_date, count(*) AS requests, count(*) FILTER (successful) AS succeeded,
        count(*) FILTER (responses > 1) AS retried, count(*) FILTER (responses = 0) AS unanswered,
        list_sort(flatten(list(times))) AS times
    FROM calls
    GROUP BY ALL
)
SELECT * EXCLUDE (times), times[(95 * len(times) + 99) // 100] AS p95_ms FROM days
