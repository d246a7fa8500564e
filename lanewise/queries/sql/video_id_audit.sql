SELECT video_id, date, camera, period, row_count, p[1] AS id_camera, p[2] AS id_date, p[3] AS period_start,
       p[4] AS period_end,
       CASE WHEN p IS NULL THEN 'malformed'
            WHEN camera = p[1] AND date = p[2] AND period = p[3] || '_' || p[4] THEN 'ok' ELSE 'mismatch' END AS verdict
FROM (
    SELECT video_id, date, camera, period, count(*) AS row_count,
           CASE WHEN len(string_split(video_id, '_')) = 4 THEN string_split(video_id, '_') END AS p
    FROM detections GROUP BY video_id, date, camera, period
)
