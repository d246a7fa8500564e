SELECT camera, origin, destination, count(*) AS track_count,
       count(*) / sum(count(*)) OVER (PARTITION BY camera) AS share,
       median(frames::DOUBLE) AS median_frames
FROM (
    SELECT *, 3 * ((y_first >= 160)::INT + (y_first >= 320)::INT) + (x_first >= 160)::INT + (x_first >= 320)::INT
               AS origin,
           3 * ((y_last >= 160)::INT + (y_last >= 320)::INT) + (x_last >= 160)::INT + (x_last >= 320)::INT
               AS destination
    FROM camera_tracks WHERE frames_seen > 1
)
GROUP BY camera, origin, destination
