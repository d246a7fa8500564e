SELECT date, check_name, bad_value, count(*) AS row_count, count(DISTINCT video_id) AS video_count
FROM (
    SELECT date, video_id, 'camera' AS check_name, camera AS bad_value FROM detections
    WHERE camera IS NOT NULL AND camera NOT IN (SELECT camera FROM cameras)
    UNION ALL SELECT date, video_id, 'period', period FROM detections WHERE period NOT IN (FROM periods)
    UNION ALL SELECT date, video_id, 'null_track_id', NULL FROM detections WHERE track_id IS NULL
    UNION ALL SELECT date, video_id, 'null_class_name', NULL FROM detections WHERE class_name IS NULL
    UNION ALL SELECT date, video_id, 'null_camera', NULL FROM detections WHERE camera IS NULL
    UNION ALL SELECT date, video_id, 'null_period', NULL FROM detections WHERE period IS NULL
)
GROUP BY ALL
