SELECT chart_key, msg_date AS chart_date, artist_and_title, message_id, pos, pts, total_pts
FROM ({{parsed_charts}})
WHERE artist_and_title IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY chart_key, msg_date, artist_and_title ORDER BY msg_ts DESC, message_id DESC
) = 1
