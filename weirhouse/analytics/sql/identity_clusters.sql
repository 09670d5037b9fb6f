WITH RECURSIVE held AS (
    SELECT DISTINCT uid, unnest([1, 2, 3]) AS field, regexp_replace(
        unnest([phone_number, credit_card.cc_number, social_insurance_number]), '[^0-9]', '', 'g'
    ) AS number
    FROM raw_users
    WHERE uid IS NOT NULL
), links AS (
    SELECT a.uid, b.uid AS other
    FROM held AS a JOIN held AS b USING (field, number)
    WHERE length(number) >= 9 AND trim(number, '0') <> ''
), reached AS (
    SELECT DISTINCT uid, uid AS other FROM held
    UNION
    SELECT reached.uid, links.other FROM reached JOIN links ON links.uid = reached.other
)
SELECT uid, min(other) AS cluster_uid, count(*) AS cluster_size FROM reached GROUP BY uid
