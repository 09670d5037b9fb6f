WITH starts AS (
    SELECT uid, title, city, country, msg_ts, message_id
    FROM ({{parsed_users}})
    WHERE uid IS NOT NULL
    QUALIFY [title, city, country] IS DISTINCT FROM
        lag([title, city, country]) OVER (PARTITION BY uid ORDER BY msg_ts, message_id)
)
SELECT uid, CAST(row_number() OVER in_order AS INTEGER) AS version_no, title, city, country,
    msg_ts AS valid_from, lead(msg_ts) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW in_order AS (PARTITION BY uid ORDER BY msg_ts, message_id)
