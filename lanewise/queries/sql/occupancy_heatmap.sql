SELECT camera, least(floor(x / 30), 15)::INT AS cell_x, least(floor(y / 30), 15)::INT AS cell_y, count(*) AS box_count,
       count(*) / sum(count(*)) OVER (PARTITION BY camera) AS share,
       count(DISTINCT (video_id, track_id)) FILTER (NOT isnan(track_id)) AS track_count,
       avg(sqrt(x_velocity ** 2 + y_velocity ** 2))
           FILTER (NOT isnan(track_id) AND isfinite(x_velocity) AND isfinite(y_velocity)) AS mean_speed
FROM (SELECT *, (x_min::DOUBLE + x_max) / 2 AS x, (y_min::DOUBLE + y_max) / 2 AS y FROM detections)
WHERE camera IS NOT NULL AND isfinite(x + y) AND x BETWEEN 0 AND 480 AND y BETWEEN 0 AND 480
GROUP BY camera, cell_x, cell_y
