WITH partitions AS (
    SELECT date, camera, period, max(written_at) AS last_written_at,
           (SELECT max(timestamp) FROM summary_history h
            WHERE h.date = f.date AND h.camera IS NOT DISTINCT FROM f.camera AND h.period = f.period)
                AS last_summarised_at
    FROM stored_files f WHERE period IN (FROM periods) GROUP BY date, camera, period
)
SELECT date, camera, period, if(last_summarised_at IS NULL, 'missing', 'stale') AS reason, last_written_at,
       last_summarised_at,
       (SELECT count(*) FROM detections d
        WHERE d.date = p.date AND d.camera IS NOT DISTINCT FROM p.camera AND d.period = p.period) AS row_count,
       (SELECT count(*) FROM traffic t
        WHERE t.date = p.date AND t.camera IS NOT DISTINCT FROM p.camera AND t.period = p.period) AS summary_rows
FROM partitions p WHERE last_summarised_at IS NULL OR last_written_at > last_summarised_at
