SELECT video_id, frame_id, x_min, y_min, x_max, y_max, track_id, conf AS confiance, class_name,
       x_delta, y_delta, x_delta / 30 AS x_velocity, y_delta / 30 AS y_velocity, date, camera, period
FROM announced_videos JOIN raw_moves USING (video_id)
