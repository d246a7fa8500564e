WITH RECURSIVE ends AS (
    SELECT video_id, track_id, min(frame_id) AS first_frame, max(frame_id) AS last_frame,
           arg_min(x, frame_id) AS x_first, arg_min(y, frame_id) AS y_first, arg_max(x, frame_id) AS x_last,
           arg_max(y, frame_id) AS y_last
    FROM positions GROUP BY ALL
),
links AS (
    SELECT video_id, unnest([a.track_id, b.track_id]) AS here, unnest([b.track_id, a.track_id]) AS there
    FROM ends a JOIN ends b USING (video_id)
    WHERE b.first_frame - a.last_frame BETWEEN 1 AND 6
      AND sqrt((b.x_first - a.x_last) ** 2 + (b.y_first - a.y_last) ** 2) <= 20::DOUBLE * (b.first_frame - a.last_frame)
),
reach AS (
    SELECT video_id, track_id, track_id AS here FROM ends
    UNION SELECT video_id, track_id, there FROM reach JOIN links USING (video_id, here)
)
SELECT video_id, track_id, object_id, count(*) OVER whole AS track_count,
       min(first_frame) OVER whole AS first_frame, max(last_frame) OVER whole AS last_frame
FROM ends JOIN (SELECT video_id, track_id, min(here) AS object_id FROM reach GROUP BY ALL) USING (video_id, track_id)
WINDOW whole AS (PARTITION BY video_id, object_id)
