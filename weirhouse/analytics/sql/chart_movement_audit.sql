WITH entries AS (
    SELECT chart_name, chart_date, artist_and_title, pos, pos_change
    FROM chart_rows
    WHERE artist_and_title IS NOT NULL AND pos IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY chart_name, chart_date, artist_and_title ORDER BY pos, pos_change NULLS LAST
    ) = 1
)
SELECT chart_name, today.chart_date, artist_and_title, today.pos, earlier.pos AS previous_pos,
    if(today.pos = earlier.pos, '=', printf('%+d', CAST(earlier.pos AS BIGINT) - today.pos))
        AS expected_change,
    today.pos_change AS reported_change
FROM entries AS today JOIN entries AS earlier USING (chart_name, artist_and_title)
WHERE earlier.chart_date = today.chart_date - 1 AND reported_change IS DISTINCT FROM expected_change
