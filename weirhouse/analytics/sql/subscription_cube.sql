SELECT CAST(grouping(plan, term, payment_method) AS INTEGER) AS rolled_up, plan, term,
    payment_method, count(*) AS row_count, count(DISTINCT uid) AS distinct_users,
    avg(CASE status WHEN 'Active' THEN 1 WHEN 'Inactive' THEN 0 END) AS active_share
FROM ({{flat_user_records}})
GROUP BY CUBE (plan, term, payment_method)
HAVING count(*) > 0
