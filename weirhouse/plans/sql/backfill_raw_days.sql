WITH points AS (
    SELECT msg_date,
        CASE
            WHEN msg_date BETWEEN DATE '2025-03-10' AND DATE '2025-03-16'
                AND json_type(doc, '$.address.coordinates') = 'OBJECT' THEN [lat, lng]
            ELSE [stored_lat, stored_lng]
        END AS point
    FROM ({{parsed_users}})
)
SELECT msg_date, count(*) AS row_count, count(*) FILTER (list_count(point) = 2) AS rows_with_point,
    max(point[1]) FILTER (list_count(point) = 2) AS max_lat
FROM points
GROUP BY ALL
