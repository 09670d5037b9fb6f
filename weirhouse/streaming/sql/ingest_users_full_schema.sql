SELECT message_id, topic, msg_ts, {{person_columns}}, lat, lng, cc_number, plan, status,
    payment_method, term
FROM ({{parsed_users}})
