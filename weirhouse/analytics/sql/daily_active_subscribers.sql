WITH days AS (
    SELECT CAST(unnest(generate_series(min(msg_date), max(msg_date), INTERVAL 1 DAY)) AS DATE)
        AS snapshot_date
    FROM (SELECT {{decoded_message}} FROM user_messages)
), states AS (
    SELECT snapshot_date, plan, status, deleted
    FROM days JOIN ({{user_events}}) ON msg_date <= snapshot_date
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_date, uid ORDER BY msg_ts DESC, message_id DESC
    ) = 1
)
SELECT snapshot_date, plan, count(*) AS subscribers,
    count(*) FILTER (status = 'Active') AS active_subscribers
FROM states
WHERE NOT deleted
GROUP BY ALL
