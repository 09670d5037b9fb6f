id, uid, first_name, last_name, email, gender, avatar, date_of_birth, title, city, street_name,
street_address, zip_code, state, country
