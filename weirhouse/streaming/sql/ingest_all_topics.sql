SELECT flow, topic, count(*) AS stored_rows, count(name) AS named_rows,
    count(DISTINCT name) AS distinct_names
FROM (
    SELECT 'user' AS flow, topic, uid AS name FROM ({{parsed_users}})
    UNION ALL
    SELECT 'chart', topic, artist_and_title FROM ({{parsed_charts}})
)
GROUP BY ALL
