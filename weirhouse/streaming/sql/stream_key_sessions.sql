WITH keyed AS (
    SELECT try(decode(msg_key)) AS key_text, msg_ts,
        epoch_us(msg_ts) - lag(epoch_us(msg_ts)) OVER (PARTITION BY msg_key ORDER BY msg_ts)
            AS pause
    FROM user_messages
), numbered AS (
    SELECT *,
        count(*) FILTER (pause > 1800000000) OVER (PARTITION BY key_text ORDER BY msg_ts)
            AS session_no
    FROM keyed
    WHERE key_text IS NOT NULL
)
SELECT key_text AS msg_key, min(msg_ts) AS session_start, max(msg_ts) AS session_end,
    count(*) AS message_count
FROM numbered
GROUP BY key_text, session_no
