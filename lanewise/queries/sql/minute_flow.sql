WITH seen AS (
    SELECT DISTINCT video_id, track_id, frame_id // 1800 AS minute,
           min(frame_id) OVER (PARTITION BY video_id, track_id) // 1800 AS first_minute
    FROM tracked
),
minutes AS (SELECT video_id, unnest(generate_series(min(minute), max(minute)))::INT AS minute FROM seen
            GROUP BY video_id),
counts AS (
    SELECT video_id, minute, count(track_id) AS active_tracks, count(*) FILTER (minute = first_minute) AS new_tracks
    FROM minutes LEFT JOIN seen USING (video_id, minute) GROUP BY video_id, minute
)
SELECT *, (sum(new_tracks) OVER (so_far ROWS 4 PRECEDING))::BIGINT AS new_last_5,
       (sum(new_tracks) OVER so_far)::BIGINT AS total_tracks
FROM counts WINDOW so_far AS (PARTITION BY video_id ORDER BY minute)
