SELECT video_path, count(*) AS message_count, min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at
FROM ready_messages
WHERE video_path IS NOT NULL AND video_path NOT IN (SELECT path FROM recordings)
GROUP BY video_path
