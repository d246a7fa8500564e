SELECT camera, date, period,
       CASE WHEN stored_rows > 0 THEN 'done' WHEN boxes > 0 THEN 'processed'
            WHEN video_id IN (SELECT video_id FROM tracker_frames) THEN 'no_detections' ELSE 'no_output' END AS state,
       coalesce(stored_rows, boxes, 0) AS row_count
FROM announced_videos
LEFT JOIN (SELECT camera, date, period, count(*) AS stored_rows FROM detections GROUP BY ALL)
    USING (camera, date, period)
LEFT JOIN (SELECT video_id, count(*) AS boxes FROM raw_boxes GROUP BY ALL) USING (video_id)
