SELECT camera, date, period, count(*) AS row_count, count(DISTINCT frame_id) AS frame_count,
       count(*) FILTER (NOT is_tracked) AS untracked_rows, count(DISTINCT track_id) FILTER (is_tracked) AS track_count,
       count(*) FILTER (class_name IS NULL) AS unnamed_rows
FROM announced_videos JOIN raw_boxes USING (video_id)
GROUP BY ALL
