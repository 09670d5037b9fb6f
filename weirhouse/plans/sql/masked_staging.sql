SELECT id, uid, email, address.country,
    sha256('demo:' || social_insurance_number) AS insurance_token,
    CASE WHEN length(digits) >= 8 THEN right(digits, 4) END AS card_last4
FROM (SELECT *, regexp_replace(credit_card.cc_number, '[^0-9]', '', 'g') AS digits FROM raw_users)
