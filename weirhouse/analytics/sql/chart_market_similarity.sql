WITH positions AS ({{market_positions}}), markets AS (
    SELECT market, count(market_pos) AS listed
    FROM (SELECT unnest({{markets}}) AS market) LEFT JOIN positions USING (market)
    GROUP BY ALL
), shared AS (
    SELECT a.market AS market_a, b.market AS market_b, count(*) AS together,
        CASE WHEN min(a.market_pos) < max(a.market_pos) AND min(b.market_pos) < max(b.market_pos)
            THEN corr(a.market_pos, b.market_pos) END AS correlation
    FROM positions AS a JOIN positions AS b USING (chart_name, chart_date, artist_and_title)
    GROUP BY ALL
)
SELECT a.market AS market_a, b.market AS market_b, coalesce(together, 0) AS shared_entries,
    shared_entries / nullif(a.listed + b.listed - shared_entries, 0) AS overlap_share, correlation
FROM markets AS a
JOIN markets AS b ON a.market < b.market
LEFT JOIN shared ON shared.market_a = a.market AND shared.market_b = b.market
