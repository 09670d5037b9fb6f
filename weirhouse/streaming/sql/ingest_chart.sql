SELECT * EXCLUDE (message_id, topic, msg_ts, msg_date, doc)
    REPLACE (regexp_extract(CAST(peak AS VARCHAR), '^[0-9]*') AS peak)
FROM ({{parsed_charts}})
WHERE topic = 'daily'
