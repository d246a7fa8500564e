SELECT from_class, to_class, count(*) AS step_count, count(DISTINCT (video_id, track_id)) AS track_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_class) AS share
FROM (
    SELECT *, lag(to_class) OVER (PARTITION BY video_id, track_id ORDER BY frame_id) AS from_class
    FROM (
        SELECT video_id, track_id, frame_id,
               first(class_name ORDER BY if(isnan(confiance), NULL, confiance) DESC NULLS LAST, class_name) AS to_class
        FROM tracked WHERE class_name IS NOT NULL GROUP BY video_id, track_id, frame_id
    )
)
WHERE from_class IS NOT NULL GROUP BY from_class, to_class
