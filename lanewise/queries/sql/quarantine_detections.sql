SELECT *, CASE
    WHEN camera IS NULL OR camera NOT IN (SELECT camera FROM cameras) THEN 'camera'
    WHEN period IS NULL OR period NOT IN (FROM periods) THEN 'period'
    WHEN track_id IS NULL THEN 'null_track_id'
    WHEN class_name IS NULL THEN 'null_class_name'
    WHEN len(list_filter([x_min, y_min, x_max, y_max], lambda c: c IS NULL OR isnan(c) OR c < 0 OR c > 480)) > 0
         OR x_min > x_max OR y_min > y_max THEN 'bad_box'
    WHEN confiance IS NULL OR isnan(confiance) OR confiance < 0 OR confiance > 1 THEN 'bad_confidence' END AS reason
FROM detections WHERE reason IS NOT NULL
