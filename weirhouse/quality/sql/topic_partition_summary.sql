SELECT flow, topic, msg_partition, count(*) AS message_count, count(msg_key) AS keyed_messages,
    CAST(coalesce(sum(octet_length(msg_value)), 0) AS BIGINT) AS value_bytes,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, max(msg_ts) AS newest_ts,
    count(*) / sum(count(*)) OVER whole_topic AS topic_share,
    (epoch_us(max(max(msg_ts)) OVER whole_topic) - epoch_us(max(msg_ts))) // 1000000 AS idle_seconds
FROM (SELECT 'user' AS flow, * FROM user_messages UNION ALL SELECT 'chart', * FROM chart_messages)
GROUP BY flow, topic, msg_partition
WINDOW whole_topic AS (PARTITION BY flow, topic)
