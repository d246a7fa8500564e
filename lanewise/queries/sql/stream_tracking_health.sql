SELECT split_part(video_id, '_', 1) AS camera, to_timestamp(epoch_us(seen_at) // 300000000 * 300) AS window_start,
       count(*) AS frame_count, count(DISTINCT video_id) AS video_count, count(*) - count(boxes) AS empty_frames,
       coalesce(sum(boxes), 0)::BIGINT AS box_count, coalesce(sum(untracked), 0)::BIGINT AS untracked_boxes,
       untracked_boxes / nullif(box_count, 0) AS untracked_share
FROM (SELECT video_id, frame_id, try_cast(timestamp AS TIMESTAMP) AS seen_at FROM frames_once)
LEFT JOIN (
    SELECT video_id, frame_id, count(*) AS boxes, count(*) FILTER (track_id IS NULL OR isnan(track_id)) AS untracked
    FROM nested_boxes GROUP BY ALL
) USING (video_id, frame_id)
WHERE seen_at IS NOT NULL GROUP BY camera, window_start
