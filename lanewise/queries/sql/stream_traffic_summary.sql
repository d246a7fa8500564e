SELECT date, camera, period, class_name, count(DISTINCT track_id) AS vehicle_count,
       CASE WHEN abs(avg(x_velocity)) < 1e-12 THEN 0 ELSE avg(x_velocity) END AS avg_x_velocity,
       CASE WHEN abs(avg(y_velocity)) < 1e-12 THEN 0 ELSE avg(y_velocity) END AS avg_y_velocity,
       count(DISTINCT frame_id) AS frame_count,
       vehicle_count / frame_count AS density_score, vehicle_count / nullif(avg_x_velocity, 0) AS congestion_score
FROM (SELECT DISTINCT * FROM detections) WHERE period IN (FROM periods)
GROUP BY date, camera, period, class_name
