SELECT *, validation = 'passed' AS report_written,
       (SELECT count(*) FROM traffic WHERE traffic.date = days.date) AS summary_rows
FROM (
    SELECT date, status AS presence,
           CASE WHEN row_count = 0 THEN 'skipped'
                WHEN row_fault IS NOT NULL OR date IN (FROM drifted_dates) THEN 'failed' ELSE 'passed' END AS validation
    FROM day_presence
) days
