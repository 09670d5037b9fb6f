-- The declared type of every field of the stored user schema.
SELECT unnest(paths) AS path, declared FROM (VALUES
    ('INTEGER', ['id']),
    ('DATE', ['date_of_birth']),
    ('DOUBLE', ['address.coordinate.lat', 'address.coordinate.lng']),
    ('STRUCT', ['employment', 'address', 'address.coordinate', 'credit_card']),
    ('VARCHAR', [
        'uid', 'password', 'first_name', 'last_name', 'username', 'email', 'avatar', 'gender',
        'phone_number', 'social_insurance_number', 'employment.title', 'address.city',
        'address.street_name', 'address.street_address', 'address.zip_code', 'address.state',
        'address.country', 'credit_card.cc_number'
    ])
) AS types (declared, paths)
