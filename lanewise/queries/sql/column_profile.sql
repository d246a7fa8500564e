SELECT date, column_name, data_type, count(*) - count(value) AS null_count, count(*) FILTER (isnan(value)) AS nan_count,
       count(finite) AS finite_count, count(DISTINCT finite) AS distinct_count, min(finite) AS min_value,
       max(finite) AS max_value,
       CASE WHEN abs(avg(finite)) < 1e-12 THEN 0 ELSE avg(finite) END AS mean_value
FROM (
    SELECT *, CASE WHEN isfinite(value) THEN value END AS finite
    FROM (
        SELECT date,
               unnest(['frame_id', 'x_min', 'y_min', 'x_max', 'y_max', 'track_id', 'confiance',
                       'x_delta', 'y_delta', 'x_velocity', 'y_velocity']) AS column_name,
               unnest(['int', 'float', 'float', 'float', 'float', 'float', 'float', 'double', 'double', 'double',
                       'double']) AS data_type,
               unnest([frame_id::DOUBLE, x_min, y_min, x_max, y_max, track_id, confiance, x_delta, y_delta, x_velocity,
                       y_velocity]) AS value
        FROM detections
    )
)
GROUP BY date, column_name, data_type
