-- Every user message with its fields.
SELECT *, {{user_fields}}
FROM (SELECT *, {{decoded_message}} FROM user_messages)
