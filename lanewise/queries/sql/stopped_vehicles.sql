SELECT video_id, track_id, min(frame_id) AS start_frame, max(frame_id) AS end_frame,
       (end_frame - start_frame) / 30 AS seconds,
       arg_min(x, frame_id) AS x, arg_min(y, frame_id) AS y
FROM (SELECT *, count(*) FILTER (gap > 5 OR distance > 1) OVER (PARTITION BY video_id, track_id ORDER BY frame_id)
                 AS moves FROM steps)
GROUP BY video_id, track_id, moves HAVING end_frame - start_frame >= 30
