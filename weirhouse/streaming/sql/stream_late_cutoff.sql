WITH paired AS (
    SELECT *, lag(msg_ts) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) AS before
    FROM user_messages
), timed AS (
    SELECT message_id, topic, msg_partition, date_trunc('hour', msg_ts) AS hour_start,
           max(least(msg_ts, before)) FILTER (msg_ts <> before AND least(msg_ts, before) <= now())
               OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) AS clock
    FROM paired
), slowest AS (
    SELECT max(clock) AS clock FROM timed GROUP BY topic, msg_partition
    ORDER BY 1 NULLS FIRST LIMIT 1
), judged AS (
    SELECT hour_start, country, coalesce(hour_start + INTERVAL 3 HOUR <= clock, false) AS late
    FROM timed JOIN ({{parsed_users}}) USING (message_id)
)
SELECT hour_start, country, count(*) FILTER (NOT late) AS message_count,
       count(*) FILTER (late) AS late_messages,
       coalesce(hour_start + INTERVAL 3 HOUR <= (FROM slowest), false) AS closed
FROM judged
GROUP BY hour_start, country
