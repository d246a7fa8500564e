SELECT date, if(failed_check IS NULL, 'success', 'failed') AS status, failed_check, coalesce(row_count, 0) AS row_count,
       coalesce(cameras, []) AS cameras, coalesce(periods, []) AS periods, schema_valid
FROM (
    SELECT *, date NOT IN (FROM drifted_dates) AS schema_valid,
           CASE WHEN row_count IS NULL THEN 'empty' WHEN date IN (FROM drifted_dates) THEN 'schema'
                ELSE row_fault END AS failed_check
    FROM (SELECT date FROM detections UNION SELECT date FROM stored_files) LEFT JOIN day_contents USING (date)
)
