SELECT date, camera, period,
       EXISTS (FROM detections d WHERE d.date = e.date AND d.camera = e.camera) AS camera_seen,
       EXISTS (FROM detections d WHERE d.date = e.date AND d.period = e.period) AS period_seen
FROM (SELECT date, camera, period FROM stored_days, cameras, periods EXCEPT SELECT date, camera, period
      FROM detections) e
