SELECT video_id, frame_id, box_no, track_id, class_name, x_delta, y_delta, x_delta / 30 AS x_velocity,
       y_delta / 30 AS y_velocity
FROM nested_moves
