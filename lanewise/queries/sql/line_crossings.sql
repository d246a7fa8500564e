SELECT *, row_number() OVER flow AS crossing_no, frame_id - lag(frame_id) OVER flow AS headway_frames
FROM (
    SELECT video_id, track_id, if(x >= 240, 'right', 'left') AS direction, min(frame_id) AS frame_id
    FROM steps WHERE gap <= 30 AND (x >= 240) <> (x_before >= 240) GROUP BY video_id, track_id, direction
)
WINDOW flow AS (PARTITION BY video_id, direction ORDER BY frame_id, track_id)
