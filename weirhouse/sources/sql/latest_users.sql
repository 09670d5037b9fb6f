-- The last update of each user who was not deleted after it.
SELECT * FROM ({{user_events}})
QUALIFY row_number() OVER (PARTITION BY uid ORDER BY msg_ts DESC, message_id DESC) = 1
    AND NOT deleted
