WITH entries AS (
    SELECT chart_name, chart_date, artist_and_title, min(pos) AS pos,
        dense_rank() OVER (PARTITION BY chart_name ORDER BY chart_date)
            - row_number() OVER (PARTITION BY chart_name, artist_and_title ORDER BY chart_date)
            AS run,
        chart_date = max(chart_date) OVER (PARTITION BY chart_name) AS in_last_edition
    FROM chart_rows
    GROUP BY chart_name, chart_date, artist_and_title
)
SELECT chart_name, artist_and_title,
    CAST(row_number() OVER (PARTITION BY chart_name, artist_and_title ORDER BY run) AS INTEGER)
        AS run_no,
    min(chart_date) AS first_date, max(chart_date) AS last_date,
    CAST(count(*) AS INTEGER) AS editions, min(pos) AS best_pos,
    bool_or(in_last_edition) AS still_listed
FROM entries
WHERE artist_and_title IS NOT NULL
GROUP BY chart_name, artist_and_title, run
