SELECT message_id, topic, msg_ts,
    max(msg_ts) OVER (
        PARTITION BY topic, msg_partition ORDER BY msg_offset
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS newest_before,
    (epoch_us(newest_before) - epoch_us(msg_ts)) // 1000000 AS late_seconds
FROM user_messages
QUALIFY newest_before > msg_ts + INTERVAL 10 MINUTE
