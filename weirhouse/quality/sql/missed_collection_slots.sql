WITH calls AS (
    SELECT collector, CAST(floor(epoch(requested_at) / 600) AS BIGINT) AS slot,
        count(*) AS requests,
        bool_or(request_id IN (SELECT request_id FROM api_responses WHERE http_status < 400))
            AS served
    FROM api_requests
    GROUP BY ALL
), due AS (
    SELECT collector, unnest(generate_series(min(slot), max(slot))) AS slot
    FROM calls
    GROUP BY collector
), missed AS (
    SELECT *, slot - row_number() OVER (PARTITION BY collector ORDER BY slot) AS run
    FROM due LEFT JOIN calls USING (collector, slot)
    WHERE served IS NOT TRUE
)
SELECT collector, to_timestamp(min(slot) * 600) AS gap_start,
    to_timestamp((max(slot) + 1) * 600) AS gap_end, count(*) AS missed_slots,
    CAST(coalesce(sum(requests), 0) AS BIGINT) AS failed_requests
FROM missed
GROUP BY collector, run
