SELECT video_id, 'first' AS side,
       (row_number() OVER (PARTITION BY video_id ORDER BY track_id NULLS FIRST, class_name NULLS FIRST))::INT AS place,
       frame_id, track_id, class_name
FROM detections WHERE frame_id = 0 QUALIFY place <= 10
UNION ALL
SELECT video_id, 'last',
       (row_number() OVER (PARTITION BY video_id ORDER BY frame_id DESC, track_id NULLS FIRST,
                           class_name NULLS FIRST))::INT AS place,
       frame_id, track_id, class_name
FROM detections QUALIFY place <= 20
