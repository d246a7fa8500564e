SELECT class_name, threshold, count(*) FILTER (confiance >= threshold) AS box_count, box_count / count(*) AS box_share,
       count(DISTINCT (video_id, track_id)) FILTER (confiance >= threshold AND NOT isnan(track_id)) AS track_count
FROM detections, (SELECT unnest([0.25, 0.5, 0.625, 0.75, 0.875])::DOUBLE AS threshold)
WHERE confiance BETWEEN 0 AND 1 GROUP BY class_name, threshold
