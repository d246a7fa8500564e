SELECT video_id, track_id, frame_id, x, y,
       list_reduce(list(x) OVER stretch, lambda smooth, next: 0.25 * next + 0.75 * smooth) AS x_smooth,
       list_reduce(list(y) OVER stretch, lambda smooth, next: 0.25 * next + 0.75 * smooth) AS y_smooth
FROM (SELECT *, count(*) FILTER (gap > 30) OVER (PARTITION BY video_id, track_id ORDER BY frame_id) AS restarts
      FROM steps)
WINDOW stretch AS (PARTITION BY video_id, track_id, restarts ORDER BY frame_id)
