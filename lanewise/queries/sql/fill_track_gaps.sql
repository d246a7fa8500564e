SELECT video_id, track_id, (frame_id - gap + elapsed)::INT AS frame_id,
       x_before + (x - x_before) * (elapsed / gap) AS x, y_before + (y - y_before) * (elapsed / gap) AS y,
       gap - 1 AS lost_frames
FROM (SELECT *, unnest(range(1, gap)) AS elapsed FROM steps WHERE gap BETWEEN 2 AND 30)
