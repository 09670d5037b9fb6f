WITH homes AS (
    SELECT uid, CAST(floor(lat) AS INTEGER) AS north, CAST(floor(lng) AS INTEGER) AS east
    FROM ({{flat_user_records}})
    WHERE uid IS NOT NULL AND lat BETWEEN 20 AND 50 AND lng BETWEEN -130 AND -70
), cells AS (
    SELECT north AS cell_lat, east AS cell_lng, count(DISTINCT uid) AS user_count
    FROM homes
    GROUP BY ALL
)
SELECT cell_lat, cell_lng, user_count, count(DISTINCT uid) AS nearby_users
FROM cells JOIN homes ON abs(north - cell_lat) <= 1 AND abs(east - cell_lng) <= 1
GROUP BY ALL
