-- The best listed position of each entry in each market.
SELECT chart_name, chart_date, artist_and_title, upper(market[5:]) AS market,
    min(place) AS market_pos
FROM (UNPIVOT chart_rows ON COLUMNS('^pos_..$') INTO NAME market VALUE place)
WHERE artist_and_title IS NOT NULL AND place >= 1
GROUP BY ALL
