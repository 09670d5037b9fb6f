SELECT {{person_columns}}, stored_lat AS lat, stored_lng AS lng, cc_number
FROM ({{parsed_users}})
WHERE topic = 'dev_api_data'
