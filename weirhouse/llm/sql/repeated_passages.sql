WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS MATERIALIZED (
    SELECT row_no, doc_id, unnest(CASE WHEN len(words) = 0 THEN [NULL] ELSE words END) AS word,
           generate_subscripts(words, 1) AS place
    FROM texts
), windows AS (
    SELECT row_no, coalesce(doc_id, 9223372036854775807) AS owner, place,
           md5(string_agg(word, ' ') OVER ahead) AS passage
    FROM places
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(word) OVER ahead = 50
), repeats AS (
    SELECT row_no, place, true AS repeated FROM windows
    QUALIFY owner > min(owner) OVER (PARTITION BY passage)
), judged AS (
    SELECT row_no, doc_id, word, place,
           count(repeated) OVER (PARTITION BY row_no ORDER BY place ROWS 49 PRECEDING) > 0 AS removed
    FROM places LEFT JOIN repeats USING (row_no, place)
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM judged
GROUP BY row_no, doc_id
