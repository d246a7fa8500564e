WITH timed AS (
    SELECT video_id, distance, gap, if(isfinite(fps) AND fps > 0, fps, 30) AS fps
    FROM steps LEFT JOIN recordings
      ON path = regexp_replace(video_id, '^([^_]*)_([^_]*)_(.*)$', '/footage/\1/Video_\2/vid_\3.mp4')
    WHERE gap <= 30
)
SELECT video_id, fps, count(*) AS step_count, sum(distance) / sum(gap / fps) AS mean_speed,
       max(distance / (gap / fps)) AS max_speed
FROM timed GROUP BY video_id, fps
