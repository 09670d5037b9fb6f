SELECT message_id, topic, CAST(row_number() OVER send AS INTEGER) AS copy_number,
    min(message_id) OVER send AS first_message_id
FROM user_messages
WINDOW send AS (PARTITION BY topic, msg_ts, msg_key, msg_value ORDER BY message_id)
QUALIFY copy_number > 1
