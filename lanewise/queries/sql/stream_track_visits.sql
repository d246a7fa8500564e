WITH sightings AS (
    SELECT video_id, track_id, frame_id, count(*) AS boxes, max(conf) FILTER (isfinite(conf)) AS conf,
           frame_id - lag(frame_id) OVER (PARTITION BY video_id, track_id ORDER BY frame_id) AS gap
    FROM nested_boxes WHERE NOT isnan(track_id) GROUP BY video_id, track_id, frame_id
)
SELECT video_id, track_id, min(frame_id) AS first_frame, max(frame_id) AS last_frame, count(*) AS frames_seen,
       sum(boxes)::BIGINT AS box_count, max(conf) AS max_conf
FROM (SELECT *, count(*) FILTER (gap > 30) OVER (PARTITION BY video_id, track_id ORDER BY frame_id) AS visit
      FROM sightings)
GROUP BY video_id, track_id, visit
