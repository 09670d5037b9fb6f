WITH seen AS (
    SELECT uid, CAST(date_trunc('week', msg_date) AS DATE) AS monday,
        min(monday) OVER (PARTITION BY uid) AS cohort_week
    FROM ({{parsed_users}})
    WHERE uid IS NOT NULL
), sizes AS (
    SELECT cohort_week, count(DISTINCT uid) AS cohort_size FROM seen GROUP BY ALL
)
SELECT cohort_week, CAST((monday - cohort_week) // 7 AS INTEGER) AS weeks_later,
    count(DISTINCT uid) AS user_count, cohort_size, user_count / cohort_size AS seen_share
FROM seen JOIN sizes USING (cohort_week)
GROUP BY cohort_week, monday, cohort_size
