WITH RECURSIVE texts AS (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT row_no, doc_id,
           list_distinct([concat_ws(' ', three[1], three[2], three[3]) FOR three IN
               list_zip(words, words[2:], words[3:])[1:greatest(len(words) - 2, 1)]]) AS shingles
    FROM texts
), postings AS MATERIALIZED (
    SELECT row_no, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.row_no, b.row_no AS other
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.row_no, b.row_no, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reach (row_no, reached) AS (
    SELECT row_no, doc_id FROM sets
    UNION
    SELECT other, reached FROM reach JOIN links USING (row_no)
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT row_no, min(reached) AS component_id FROM reach GROUP BY row_no) USING (row_no)
