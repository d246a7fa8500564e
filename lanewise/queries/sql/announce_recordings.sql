SELECT camera || '_data' AS topic, path AS video_path, period, split_part(camera, '_', 1) AS camera, date,
       date || ' ' || split_part(period, '_', 1) AS timestamp, 'ready_for_processing' AS status
FROM recording_names
WHERE period IN (FROM periods) AND date IN (SELECT date FROM calendar)
