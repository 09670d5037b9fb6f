-- The JSON type of the value sent.
CASE
    WHEN json_type(sent) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
    WHEN json_type(sent) = 'VARCHAR' THEN 'string'
    ELSE lower(json_type(sent))
END
