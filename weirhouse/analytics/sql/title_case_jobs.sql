SELECT title,
    array_to_string(
        [upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(title, '\pL+|\PL+')], ''
    ) AS titled,
    count(*) AS row_count
FROM ({{flat_user_records}})
WHERE title IS NOT NULL
GROUP BY title
