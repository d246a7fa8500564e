SELECT video_id, announced_at, min(seen_at) AS first_frame_at, max(seen_at) AS last_frame_at,
       count(seen_at) AS frame_count,
       (epoch_us(first_frame_at) - epoch_us(announced_at)) / 1e6 AS wait_seconds
FROM (SELECT video_id, min(announced_at) AS announced_at FROM announced_videos GROUP BY video_id)
LEFT JOIN (SELECT video_id, try_cast(timestamp || 'Z' AS TIMESTAMPTZ) AS seen_at FROM frames_once) USING (video_id)
GROUP BY video_id, announced_at
