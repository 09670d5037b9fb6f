SELECT message_id, topic, msg_date, key_text, value_text,
    CAST(octet_length(msg_value) AS INTEGER) AS value_bytes
FROM (SELECT *, {{decoded_message}} FROM user_messages)
