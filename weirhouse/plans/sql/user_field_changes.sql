WITH fields AS (
    SELECT message_id, uid, msg_ts, doc, unnest([
        'email', 'phone_number', 'employment.title', 'address.country', 'subscription.plan',
        'subscription.status'
    ]) AS field_path
    FROM ({{parsed_users}})
    WHERE uid IS NOT NULL
)
SELECT message_id, field_path, uid, msg_ts AS changed_at,
    lag(doc ->> ('$.' || field_path)) OVER in_order AS old_value,
    doc ->> ('$.' || field_path) AS new_value
FROM fields
WINDOW in_order AS (PARTITION BY uid, field_path ORDER BY msg_ts, message_id)
QUALIFY row_number() OVER in_order > 1 AND old_value IS DISTINCT FROM new_value
