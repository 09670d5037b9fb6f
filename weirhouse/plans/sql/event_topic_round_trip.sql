SELECT CAST(user_id AS VARCHAR) AS msg_key, * FROM events
