WITH classes AS (
    SELECT date, camera, period, video_id, track_id, class_name, count(class_name) AS votes, sum(speed) AS total,
           count(speed) AS timed
    FROM tracked WHERE period IN (FROM periods) GROUP BY date, camera, period, video_id, track_id, class_name
),
vehicles AS (
    SELECT date, camera, period, first(class_name ORDER BY votes DESC, class_name) AS class_name,
           sum(total) / nullif(sum(timed), 0) AS speed
    FROM classes GROUP BY date, camera, period, video_id, track_id
)
SELECT date, camera, period, class_name, count(*) AS vehicle_count, avg(speed) AS mean_speed,
       vehicle_count / nullif(mean_speed, 0) AS congestion_score
FROM vehicles GROUP BY date, camera, period, class_name
