SELECT q.request_id, response_id, collector, http_status,
    (epoch_us(finished_at) - epoch_us(requested_at)) // 1000 AS wait_ms
FROM api_requests AS q
LEFT JOIN (SELECT DISTINCT * FROM api_responses) AS r
    ON r.request_id = q.request_id
    AND finished_at BETWEEN requested_at AND requested_at + INTERVAL 10 MINUTE
