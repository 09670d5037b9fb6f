SELECT {{dimension_columns}}, msg_ts AS updated_at, message_id FROM ({{latest_users}})
