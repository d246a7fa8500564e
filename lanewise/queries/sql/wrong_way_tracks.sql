SELECT *, count(*) OVER (PARTITION BY camera, lane) AS lane_tracks,
       lane_tracks - count(*) OVER (PARTITION BY camera, lane, direction) AS opposing_tracks
FROM (
    SELECT camera, video_id, track_id, try_cast(floor((y_first + y_last) / 2 / 60) AS INT) AS lane,
           if(x_last > x_first, 'right', 'left') AS direction, x_last - x_first AS x_shift
    FROM camera_tracks WHERE abs(x_last - x_first) >= 200
)
QUALIFY lane_tracks >= 5 AND opposing_tracks >= 0.8 * lane_tracks
