WITH actual AS (
    SELECT path, date, unnest(fields, recursive := true), generate_subscripts(fields, 1) AS place FROM stored_files
),
expected AS (SELECT path, date, expected_fields.* FROM stored_files, expected_fields WHERE fields IS NOT NULL),
matched AS (SELECT path, name, date, e, a FROM expected e JOIN actual a USING (path, name, date))
SELECT path, name AS column_name, 'missing' AS problem, date, type AS expected, NULL AS actual
FROM expected ANTI JOIN actual USING (path, name)
UNION ALL SELECT path, name, 'extra', date, NULL, type FROM actual ANTI JOIN expected USING (path, name)
UNION ALL SELECT path, name, 'type', date, e.type, a.type FROM matched WHERE e.type <> a.type
UNION ALL SELECT path, name, 'nullability', date, 'true', 'false' FROM matched WHERE NOT a.nullable
UNION ALL SELECT path, name, 'position', date, e.place::VARCHAR, a.place::VARCHAR FROM matched WHERE e.place <> a.place
UNION ALL SELECT path, NULL, 'unreadable', date, NULL, NULL FROM stored_files WHERE fields IS NULL
