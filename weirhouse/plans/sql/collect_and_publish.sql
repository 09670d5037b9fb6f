SELECT 'dev_api_data' AS topic, CAST(NULL AS VARCHAR) AS msg_key, id, uid, last_name, country, plan
FROM ({{collected_users}})
