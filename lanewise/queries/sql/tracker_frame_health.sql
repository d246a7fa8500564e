SELECT video_id, count(*) AS frame_count, sum(copies - 1)::BIGINT AS repeated_rows,
       count(*) FILTER (raw IS NULL OR len(raw) = 0) AS empty_frames,
       count(*) FILTER (len(raw[1]) = 7) AS tracked_frames, count(*) FILTER (len(raw[1]) = 6) AS untracked_frames,
       count(*) FILTER (len(raw[1]) NOT IN (6, 7)) AS bad_frames,
       coalesce(any_value(boxes), 0) AS box_count, coalesce(any_value(unnamed), 0) AS unknown_class_boxes,
       untracked_frames / nullif(tracked_frames + untracked_frames, 0) AS untracked_share
FROM (SELECT *, count(*) AS copies FROM tracker_frames GROUP BY ALL)
LEFT JOIN (SELECT video_id, count(*) AS boxes, count(*) - count(class_name) AS unnamed FROM raw_boxes GROUP BY ALL)
    USING (video_id)
GROUP BY video_id
