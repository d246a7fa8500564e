WITH boxes AS (
    SELECT *, (x_min::DOUBLE + x_max) / 2 AS x, (y_min::DOUBLE + y_max) / 2 AS y,
           count(*) OVER (PARTITION BY video_id, track_id, frame_id) = 1
               AND coalesce(isfinite(x) AND isfinite(y), false) AS sound
    FROM (SELECT DISTINCT * FROM tracked)
),
checked AS (
    SELECT *, coalesce(x - lag(x) OVER track, 0) AS x_move, coalesce(y - lag(y) OVER track, 0) AS y_move
    FROM boxes WINDOW track AS (PARTITION BY video_id, track_id ORDER BY frame_id)
    QUALIFY sound AND coalesce(lag(sound) OVER track, true)
)
SELECT video_id, count(*) AS checked_rows,
       count(*) - count(*) FILTER (abs(x_delta - x_move) <= 0.001 AND abs(y_delta - y_move) <= 0.001) AS bad_delta_rows,
       count(*) - count(*) FILTER (abs(x_velocity - x_move / 30) <= 0.0001 AND abs(y_velocity - y_move / 30) <= 0.0001)
           AS bad_velocity_rows
FROM checked GROUP BY video_id
