SELECT {{dimension_columns}}, msg_ts AS updated_at, message_id
FROM ({{user_events}})
WHERE msg_date <= DATE '2025-03-16'
QUALIFY row_number() OVER (PARTITION BY uid ORDER BY msg_ts DESC, message_id DESC) = 1
    AND NOT deleted
