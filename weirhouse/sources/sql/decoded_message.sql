-- Select list over a message log. doc is the value's text if it is one JSON object.
CAST(make_timestamp(epoch_us(msg_ts)) AS DATE) AS msg_date,
try(decode(msg_key)) AS key_text,
try(decode(msg_value)) AS value_text,
CASE WHEN try(json_type(value_text)) = 'OBJECT' THEN value_text END AS doc
