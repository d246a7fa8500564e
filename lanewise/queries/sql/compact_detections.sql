SELECT date, camera, period, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
       min(frame_id) AS first_frame, max(frame_id) AS last_frame, 1::BIGINT AS file_count
FROM (SELECT *, count(*) AS copies FROM detections GROUP BY ALL)
GROUP BY date, camera, period
