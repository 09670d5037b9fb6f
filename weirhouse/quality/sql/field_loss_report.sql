WITH types AS (
    SELECT 'user' AS flow, * FROM ({{stored_user_types}})
    UNION ALL
    SELECT 'chart', unnest(paths), declared FROM (VALUES
        ('INTEGER', ['Pos', 'Days', 'Peak', 'Pts'] || {{markets}}),
        ('BIGINT', ['Pts+', 'TPts']),
        ('VARCHAR', ['Pos+', 'Artist and Title'])
    ) AS chart_types (declared, paths)
), messages AS (
    SELECT 'user' AS flow, message_id, {{decoded_message}} FROM user_messages
    UNION ALL
    SELECT 'chart', message_id, {{decoded_message}} FROM chart_messages
), fields AS (
    SELECT flow, path, declared, message_id, doc IS NULL AS unreadable,
        doc -> ('/' || replace(path, '.', '/')) AS sent, {{is_mistyped}} AS mistyped
    FROM types LEFT JOIN messages USING (flow)
), fates AS (
    SELECT flow, path, CASE
        WHEN message_id IS NULL THEN NULL
        WHEN unreadable THEN 'unreadable'
        WHEN EXISTS (
            SELECT * FROM fields AS around
            WHERE around.mistyped AND around.flow = leaf.flow
                AND around.message_id = leaf.message_id
                AND starts_with(leaf.path || '.', around.path || '.')
        ) THEN 'mistyped'
        WHEN json_type(sent) <> 'NULL' THEN 'filled'
        ELSE 'missing'
    END AS fate
    FROM fields AS leaf
    WHERE declared <> 'STRUCT'
)
SELECT flow, path AS field_path, count(*) FILTER (fate = 'unreadable') AS unreadable,
    count(*) FILTER (fate = 'mistyped') AS mistyped, count(*) FILTER (fate = 'missing') AS missing,
    count(*) FILTER (fate = 'filled') AS filled
FROM fates
GROUP BY ALL
