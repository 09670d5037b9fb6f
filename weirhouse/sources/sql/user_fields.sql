-- Select list of the user fields in doc. The stored schema's point is stored_lat and stored_lng.
CASE WHEN json_type(doc, '$.id') LIKE '%INT' THEN TRY_CAST(doc ->> '$.id' AS INTEGER) END AS id,
doc ->> '$.uid' AS uid,
doc ->> '$.password' AS password,
doc ->> '$.first_name' AS first_name,
doc ->> '$.last_name' AS last_name,
doc ->> '$.username' AS username,
doc ->> '$.email' AS email,
doc ->> '$.avatar' AS avatar,
doc ->> '$.gender' AS gender,
doc ->> '$.phone_number' AS phone_number,
doc ->> '$.social_insurance_number' AS social_insurance_number,
CASE WHEN regexp_full_match(doc ->> '$.date_of_birth', '\d{4}-\d\d-\d\d')
    THEN TRY_CAST(doc ->> '$.date_of_birth' AS DATE) END AS date_of_birth,
doc ->> '$.employment.title' AS title,
doc ->> '$.address.city' AS city,
doc ->> '$.address.street_name' AS street_name,
doc ->> '$.address.street_address' AS street_address,
doc ->> '$.address.zip_code' AS zip_code,
doc ->> '$.address.state' AS state,
doc ->> '$.address.country' AS country,
TRY_CAST(CAST(doc -> '$.address.coordinate.lat' AS VARCHAR) AS DOUBLE) AS stored_lat,
TRY_CAST(CAST(doc -> '$.address.coordinate.lng' AS VARCHAR) AS DOUBLE) AS stored_lng,
TRY_CAST(CAST(doc -> '$.address.coordinates.lat' AS VARCHAR) AS DOUBLE) AS lat,
TRY_CAST(CAST(doc -> '$.address.coordinates.lng' AS VARCHAR) AS DOUBLE) AS lng,
doc ->> '$.credit_card.cc_number' AS cc_number,
doc ->> '$.subscription.plan' AS plan,
doc ->> '$.subscription.status' AS status,
doc ->> '$.subscription.payment_method' AS payment_method,
doc ->> '$.subscription.term' AS term
