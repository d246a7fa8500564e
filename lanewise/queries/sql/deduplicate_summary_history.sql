SELECT *, count(DISTINCT timestamp) OVER same_key AS versions, count(*) OVER same_key - 1 AS removed_rows,
       vehicle_count - arg_min(vehicle_count, timestamp) OVER same_key AS count_change
FROM summary_history
WINDOW same_key AS (PARTITION BY date, camera, period, class_name)
QUALIFY row_number() OVER (same_key ORDER BY timestamp DESC) = 1
