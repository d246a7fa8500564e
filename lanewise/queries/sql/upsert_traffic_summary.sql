SELECT * EXCLUDE (is_new),
       CASE WHEN count(*) OVER same_key = 2 THEN 'updated' WHEN is_new THEN 'inserted' ELSE 'kept' END AS origin
FROM (SELECT *, true AS is_new FROM traffic UNION ALL SELECT * EXCLUDE (timestamp), false FROM latest)
WINDOW same_key AS (PARTITION BY date, camera, period, class_name)
QUALIFY is_new = bool_or(is_new) OVER same_key
