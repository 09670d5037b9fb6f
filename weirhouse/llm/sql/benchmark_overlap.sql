WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, is_item, doc_id, item_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id, text FROM documents
        UNION ALL BY NAME
        SELECT true AS is_item, item_id::VARCHAR AS item_id, text FROM benchmark
    )
), places AS (
    SELECT row_no, is_item, item_id, least(len(words), 10) AS own_width,
           unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), stretches AS MATERIALIZED (
    SELECT *, list(word) OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM places
), windows AS (
    SELECT item_id, own_width AS width, ahead AS phrase
    FROM stretches WHERE is_item AND len(ahead) = own_width
), phrases AS (
    SELECT row_no, place, width, ahead[1:width] AS phrase
    FROM stretches, (SELECT DISTINCT width FROM windows)
    WHERE NOT is_item
), hits AS (
    SELECT row_no, item_id, unnest(range(place, place + width)) AS hit
    FROM phrases JOIN windows USING (width, phrase)
), found AS (
    SELECT row_no, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, found.row_no IS NOT NULL AS contaminated
FROM texts LEFT JOIN found ON texts.row_no = found.row_no
WHERE NOT is_item
