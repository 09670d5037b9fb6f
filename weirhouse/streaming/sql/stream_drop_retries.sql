SELECT topic, msg_ts, key_text AS msg_key, id, uid, country
FROM ({{parsed_users}}) AS m
QUALIFY row_number() OVER (PARTITION BY topic, msg_ts, m.msg_key, msg_value) = 1
