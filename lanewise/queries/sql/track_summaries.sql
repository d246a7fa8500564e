SELECT video_id, track_id, min(frame_id) AS first_frame, max(frame_id) AS last_frame, count(*) AS frames_seen,
       coalesce(max(gap), 0) AS longest_gap,
       arg_max(x, frame_id) - arg_min(x, frame_id) AS x_shift, arg_max(y, frame_id) - arg_min(y, frame_id) AS y_shift,
       coalesce(sum(distance), 0) AS path_length, class_name
FROM steps JOIN (
    SELECT video_id, track_id, first(class_name ORDER BY votes DESC, class_name) AS class_name
    FROM (SELECT video_id, track_id, class_name, count(class_name) AS votes FROM placed
          GROUP BY video_id, track_id, class_name)
    GROUP BY video_id, track_id
) USING (video_id, track_id)
GROUP BY video_id, track_id, class_name
