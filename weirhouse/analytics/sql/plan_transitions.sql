WITH stays AS (
    SELECT uid, plan, msg_ts, message_id
    FROM ({{parsed_users}})
    WHERE uid IS NOT NULL AND plan IS NOT NULL
    QUALIFY plan IS DISTINCT FROM lag(plan) OVER (PARTITION BY uid ORDER BY msg_ts, message_id)
), moves AS (
    SELECT uid, plan AS from_plan, lead(plan) OVER in_order AS to_plan,
        (epoch_us(lead(msg_ts) OVER in_order) - epoch_us(msg_ts)) / 3600000000 AS stay_hours
    FROM stays
    WINDOW in_order AS (PARTITION BY uid ORDER BY msg_ts, message_id)
)
SELECT from_plan, to_plan, count(*) AS moves, count(DISTINCT uid) AS user_count,
    avg(stay_hours) AS mean_stay_hours
FROM moves
WHERE to_plan IS NOT NULL
GROUP BY ALL
