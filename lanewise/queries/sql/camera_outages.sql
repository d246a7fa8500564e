WITH span AS (SELECT min(day) AS start, max(day) AS finish FROM calendar
              WHERE date IN (SELECT date FROM summary_history)),
silent AS (
    SELECT camera, day, finish, day - (row_number() OVER (PARTITION BY camera ORDER BY day))::INT AS run
    FROM cameras c, calendar d, span
    WHERE day BETWEEN start AND finish
        AND NOT EXISTS (FROM summary_history h WHERE h.camera = c.camera AND h.date = d.date)
)
SELECT camera, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS day_count,
       max(day) = max(finish) AS ongoing
FROM silent GROUP BY camera, run
