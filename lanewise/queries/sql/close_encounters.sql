SELECT video_id, track_a, track_b, count(*) AS close_frames, min(frame_id) AS first_frame, max(frame_id) AS last_frame,
       min(distance) AS min_distance
FROM (
    SELECT video_id, frame_id, a.track_id AS track_a, b.track_id AS track_b,
           sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) AS distance
    FROM positions a JOIN positions b USING (video_id, frame_id)
)
WHERE track_a < track_b AND distance < 30
GROUP BY video_id, track_a, track_b HAVING close_frames >= 3
