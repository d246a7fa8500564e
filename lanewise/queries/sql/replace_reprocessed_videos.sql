WITH versions AS (
    SELECT date, camera, period, frame_id, track_id, false AS is_new FROM detections
    UNION ALL SELECT date, camera, period, frame_id, track_id, true FROM nested_moves
),
final AS (
    SELECT *, CASE WHEN bool_and(is_new) OVER folder THEN 'added' WHEN bool_or(is_new) OVER folder THEN 'replaced'
                   ELSE 'kept' END AS origin
    FROM versions WINDOW folder AS (PARTITION BY date, camera, period)
    QUALIFY is_new = bool_or(is_new) OVER folder
)
SELECT date, camera, period, origin, count(*) AS row_count, count(DISTINCT frame_id) AS frame_count,
       count(DISTINCT track_id) AS track_count
FROM final GROUP BY ALL
