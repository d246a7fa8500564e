SELECT camera, date, coalesce(camera IN (SELECT camera FROM cameras), false) AS expected, count(*) AS file_count,
       count(*) FILTER (size_bytes = 0) AS empty_files, sum(size_bytes)::BIGINT AS total_bytes,
       coalesce(sum(frame_total / if(isfinite(fps) AND fps > 0, fps, 30)), 0) AS footage_seconds
FROM (
    SELECT * REPLACE (if(well_formed, camera, NULL) AS camera, if(well_formed, date, NULL) AS date)
    FROM (
        SELECT *, date IN (SELECT date FROM calendar)
                  AND regexp_full_match(period, '([01]\d|2[0-3]):[0-5]\d_([01]\d|2[0-3]):[0-5]\d') AS well_formed
        FROM recording_names
    )
)
GROUP BY camera, date
