WITH last_attempts AS (
    SELECT *, nullif(regexp_extract(stdout, '([0-9]+)[ \t\n\v\f\r]+(?i:lignes)', 1), '') AS in_stdout,
           nullif(regexp_extract(stderr, '([0-9]+)[ \t\n\v\f\r]+(?i:lignes)', 1), '') AS in_stderr
    FROM attempts WHERE step = 'presence' QUALIFY attempt = max(attempt) OVER (PARTITION BY run_id)
)
SELECT run_id, strftime(try_strptime(ds, '%Y-%m-%d'), '%d-%m-%Y') AS date,
       CASE WHEN cause IS NULL THEN try_cast(coalesce(in_stdout, in_stderr, '0') AS BIGINT) END AS row_count,
       CASE WHEN cause IS NOT NULL THEN 'failed' WHEN in_stdout IS NOT NULL THEN 'stdout'
            WHEN in_stderr IS NOT NULL THEN 'stderr' ELSE 'none' END AS source,
       if(row_count > 0, 'validate_schema', 'skip_validation') AS next_step
FROM last_attempts
