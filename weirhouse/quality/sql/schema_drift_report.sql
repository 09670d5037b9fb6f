WITH RECURSIVE fields AS (
    SELECT message_id, msg_ts, CAST([] AS VARCHAR[]) AS names, json(doc) AS sent
    FROM (SELECT *, {{decoded_message}} FROM user_messages)
    UNION ALL
    SELECT message_id, msg_ts, list_append(names, unnest(json_keys(sent))), unnest(sent -> '$.*')
    FROM fields
    WHERE json_type(sent) = 'OBJECT'
), in_use AS (
    SELECT array_to_string(names, '.') AS path, {{json_kind}} AS kind,
        count(DISTINCT message_id) AS messages, min(msg_ts) AS first_seen, max(msg_ts) AS last_seen
    FROM fields
    WHERE len(names) > 0
    GROUP BY ALL
)
SELECT path AS field_path, coalesce(kind, 'absent') AS json_type,
    coalesce(messages, 0) AS message_count, first_seen, last_seen, declared IS NOT NULL AS declared
FROM in_use FULL JOIN ({{stored_user_types}}) USING (path)
