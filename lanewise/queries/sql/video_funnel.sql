WITH videos AS (
    SELECT camera, date, period FROM recording_names
    UNION SELECT camera, date, period FROM ready_messages
    UNION SELECT camera, date, period FROM detections
)
SELECT *, CASE WHEN NOT recorded THEN 'recorded' WHEN NOT announced THEN 'announced'
               WHEN NOT "stored" THEN 'stored' WHEN NOT summarised THEN 'summarised' END AS stuck_at
FROM (
    SELECT *,
           EXISTS (FROM recording_names s WHERE s.camera = v.camera AND s.date = v.date AND s.period = v.period)
               AS recorded,
           EXISTS (FROM ready_messages s WHERE s.camera = v.camera AND s.date = v.date AND s.period = v.period)
               AS announced,
           EXISTS (FROM detections s WHERE s.camera = v.camera AND s.date = v.date AND s.period = v.period) AS "stored",
           EXISTS (FROM summary_history s WHERE s.camera = v.camera AND s.date = v.date AND s.period = v.period)
               AS summarised
    FROM videos v WHERE camera IS NOT NULL AND date IS NOT NULL AND period IN (FROM periods)
)
