SELECT topic, time_bucket(INTERVAL 10 MINUTE, msg_ts) AS window_start, count(*) AS message_count,
    count(*) - count(doc) AS unreadable,
    CAST(coalesce(sum(octet_length(msg_value)), 0) AS BIGINT) AS value_bytes
FROM (SELECT *, {{decoded_message}} FROM user_messages)
GROUP BY ALL
