WITH entries AS (
    SELECT chart_name, CAST(date_trunc('week', chart_date) AS DATE) AS week_start, artist_and_title,
        max(pts) AS pts
    FROM chart_rows
    WHERE artist_and_title IS NOT NULL AND pts IS NOT NULL
    GROUP BY chart_name, chart_date, artist_and_title
)
SELECT chart_name, week_start,
    CAST(row_number() OVER (
        PARTITION BY chart_name, week_start ORDER BY sum(pts) DESC, artist_and_title
    ) AS INTEGER) AS week_pos,
    artist_and_title, CAST(sum(pts) AS BIGINT) AS week_points,
    CAST(count(*) AS INTEGER) AS days_charted
FROM entries
GROUP BY chart_name, week_start, artist_and_title
QUALIFY week_pos <= 10
