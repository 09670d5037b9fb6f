-- DuckDB's edit distance counts bytes, so single edits are spelt out by code point.
WITH accounts AS (
    SELECT DISTINCT uid, date_of_birth,
        lower(trim(first_name, ' ')) || ' ' || lower(trim(last_name, ' ')) AS name
    FROM raw_users
), cut AS (
    SELECT *, [name[:i - 1] || name[i + 1:] FOR i IN generate_series(1, length(name))] AS cuts
    FROM accounts
)
SELECT a.uid AS uid_a, b.uid AS uid_b, min(CAST(a.name <> b.name AS INTEGER)) AS name_distance
FROM cut AS a JOIN cut AS b ON a.date_of_birth = b.date_of_birth AND a.uid < b.uid
WHERE list_contains(a.cuts, b.name) OR list_contains(b.cuts, a.name)
    OR len([pair FOR pair IN list_zip(a.cuts, b.cuts) IF pair[1] = pair[2]]) > 0
GROUP BY ALL
