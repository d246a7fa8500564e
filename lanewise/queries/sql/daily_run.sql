SELECT date, camera, period, class_name, count(DISTINCT track_id) AS vehicle_count,
       CASE WHEN abs(avg(x_delta / 30)) < 1e-12 THEN 0 ELSE avg(x_delta / 30) END AS avg_x_velocity,
       CASE WHEN abs(avg(y_delta / 30)) < 1e-12 THEN 0 ELSE avg(y_delta / 30) END AS avg_y_velocity,
       count(DISTINCT frame_id) AS frame_count,
       vehicle_count / frame_count AS density_score, vehicle_count / nullif(avg_x_velocity, 0) AS congestion_score
FROM recording_names JOIN raw_moves ON video_id = camera || '_' || date || '_' || period
WHERE camera IN (SELECT camera FROM cameras) AND date IN (SELECT date FROM calendar) AND period IN (FROM periods)
GROUP BY date, camera, period, class_name
