SELECT unnest(user_records, recursive := true) FROM user_records
