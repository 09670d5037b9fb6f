SELECT unnest(raw_users, recursive := true) FROM raw_users
