WITH span AS (
    SELECT min(day) AS first_day, max(day) AS last_day FROM calendar
    WHERE date IN (SELECT regexp_extract(path, '^/footage/[^/]+/Video_([^/]+)/', 1) FROM recordings)
),
expected AS (
    SELECT camera, date, period, '/footage/' || camera || '/Video_' || date || '/' AS folder,
           folder || 'vid_' || period || '.mp4' AS expected_path
    FROM cameras, calendar, span, periods WHERE day BETWEEN first_day AND last_day
)
SELECT camera, date, period, expected_path,
       if(EXISTS (FROM recordings WHERE starts_with(path, folder)), 'no_file', 'no_folder') AS reason
FROM expected WHERE expected_path NOT IN (SELECT path FROM recordings)
