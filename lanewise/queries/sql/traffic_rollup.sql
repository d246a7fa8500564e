SELECT CASE grouping(week_start, camera, class_name) WHEN 0 THEN 'week_camera_class' WHEN 1 THEN 'week_camera'
            WHEN 2 THEN 'week_class' WHEN 3 THEN 'week' ELSE 'total' END AS level,
       week_start, camera, class_name, sum(vehicle_count)::BIGINT AS vehicle_count, count(DISTINCT date) AS day_count,
       sum(vehicle_count) / nullif(sum(frame_count), 0) AS density_score,
       sum(abs(avg_x_velocity) * frame_count) FILTER (isfinite(avg_x_velocity))
           / nullif(sum(frame_count) FILTER (isfinite(avg_x_velocity)), 0) AS abs_x_velocity
FROM (SELECT *, date_trunc('week', day)::DATE AS week_start FROM latest JOIN calendar USING (date))
GROUP BY GROUPING SETS ((week_start, camera, class_name), (week_start, camera), (week_start, class_name), (week_start),
                        ())
HAVING count(*) > 0
