WITH messages AS ({{parsed_users}}), deleted AS (
    SELECT key_text FROM messages WHERE msg_value IS NULL
), marked AS (
    SELECT msg_date,
        msg_value IS NOT NULL AND (key_text IN (FROM deleted) OR uid IN (FROM deleted)) AS erased
    FROM messages
)
SELECT msg_date, count(*) AS messages_sent, count(*) FILTER (erased IS NOT TRUE) AS messages_kept
FROM marked
GROUP BY ALL
