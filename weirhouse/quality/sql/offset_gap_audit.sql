SELECT flow, topic, msg_partition,
    lag(msg_offset) OVER (PARTITION BY flow, topic, msg_partition ORDER BY msg_offset) + 1
        AS gap_start,
    msg_offset - 1 AS gap_end, gap_end - gap_start + 1 AS missing_offsets
FROM (SELECT 'user' AS flow, * FROM user_messages UNION ALL SELECT 'chart', * FROM chart_messages)
QUALIFY missing_offsets > 0
