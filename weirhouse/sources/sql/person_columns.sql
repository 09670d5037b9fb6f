-- The leaves that come before the point in both user schemas.
id, uid, password, first_name, last_name, username, email, avatar, gender, phone_number,
social_insurance_number, date_of_birth, title, city, street_name, street_address, zip_code, state,
country
