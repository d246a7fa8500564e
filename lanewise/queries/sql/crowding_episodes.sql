WITH crowded AS (
    SELECT video_id, frame_id, list(DISTINCT track_id) AS in_view, count(DISTINCT track_id) AS load,
           frame_id - lag(frame_id) OVER (PARTITION BY video_id ORDER BY frame_id) AS gap
    FROM tracked GROUP BY video_id, frame_id HAVING count(DISTINCT track_id) >= 5
)
SELECT video_id, min(frame_id) AS start_frame, max(frame_id) AS end_frame, count(*) AS crowded_frames,
       max(load) AS peak_load,
       first(frame_id ORDER BY load DESC, frame_id) AS peak_frame,
       list_unique(flatten(list(in_view)))::BIGINT AS track_count
FROM (SELECT *, count(*) FILTER (gap > 30) OVER (PARTITION BY video_id ORDER BY frame_id) AS episode FROM crowded)
GROUP BY video_id, episode HAVING end_frame - start_frame >= 10
