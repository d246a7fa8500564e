SELECT run_id, step, arg_max(ds, attempt) AS ds, count(*) AS attempts, count(cause) AS failed_attempts,
       CASE WHEN arg_max(cause IS NOT NULL, attempt) THEN 'failed' WHEN count(cause) > 0 THEN 'recovered'
            ELSE 'success' END AS status,
       arg_max(cause, attempt) FILTER (cause IS NOT NULL) AS cause
FROM attempts GROUP BY run_id, step
