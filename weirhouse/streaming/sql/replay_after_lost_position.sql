SELECT topic, msg_partition, msg_offset, if(msg_date < DATE '2025-03-17', 1, 2) AS load_number,
    uid, country
FROM ({{parsed_users}})
