WITH entries AS (
    SELECT trim(split_part(artist_and_title, ' - ', 1), ' ') AS artist, artist_and_title,
        min(pos) AS pos, coalesce(max(pts), 0) AS pts
    FROM chart_rows
    WHERE contains(artist_and_title, ' - ')
    GROUP BY chart_name, chart_date, artist_and_title
)
SELECT artist, count(DISTINCT artist_and_title) AS songs, count(*) AS entries, min(pos) AS best_pos,
    CAST(sum(pts) AS BIGINT) AS points, rank() OVER (ORDER BY sum(pts) DESC) AS artist_rank
FROM entries
WHERE artist <> ''
GROUP BY artist
