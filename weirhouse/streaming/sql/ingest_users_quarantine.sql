WITH messages AS ({{parsed_users}}), mistyped AS (
    SELECT message_id
    FROM (SELECT *, doc -> ('$.' || path) AS sent FROM messages, ({{stored_user_types}}))
    WHERE {{is_mistyped}}
), judged AS (
    SELECT message_id, uid, CASE
        WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'no_value'
        WHEN json_valid(value_text) IS NOT TRUE THEN 'not_json'
        WHEN doc IS NULL THEN 'not_object'
        WHEN message_id IN (SELECT message_id FROM mistyped) THEN 'mistyped'
        WHEN id IS NULL OR uid IS NULL THEN 'missing_key'
    END AS reason
    FROM messages
)
SELECT message_id, if(reason IS NULL, 'raw', 'quarantine') AS destination, reason, uid FROM judged
