SELECT message_id, regexp_extract(CAST(peak AS VARCHAR), '^[0-9]*') AS peak_from_int,
    regexp_extract(doc ->> '$.Peak', '^[0-9]*') AS peak_from_text
FROM ({{parsed_charts}})
