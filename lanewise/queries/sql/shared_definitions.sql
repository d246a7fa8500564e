-- Definitions that several statements use; every statement is run below this WITH clause.
WITH periods AS (SELECT unnest(['09:00_10:00', '10:00_11:00']) AS period),
calendar AS (
    SELECT day, strftime(day, '%d-%m-%Y') AS date
    FROM (SELECT unnest(generate_series(DATE '1990-01-01', DATE '2060-12-31', INTERVAL 1 DAY))::DATE AS day)
),
stored_days AS (
    SELECT date FROM calendar
    WHERE day >= (SELECT min(day) FROM calendar WHERE date IN (SELECT date FROM detections))
      AND day <= (SELECT max(day) FROM calendar WHERE date IN (SELECT date FROM detections))
),
recording_names AS (
    SELECT * EXCLUDE (parts), parts.camera, parts.date, parts.period
    FROM (
        SELECT *, regexp_extract(path, '^/footage/([^/]+)/Video_([^/]+)/vid_([^/]+)\.mp4$',
                                 ['camera', 'date', 'period']) AS parts
        FROM recordings
    )
),
messages AS (
    SELECT topic, log_partition, log_offset, logged_at, body IS NOT NULL AS decoded,
           body ->> 'video_path' AS video_path, body ->> 'period' AS period, body ->> 'camera' AS camera,
           body ->> 'date' AS date, body ->> 'timestamp' AS timestamp, body ->> 'status' AS status
    FROM (
        SELECT *, CASE WHEN encode(text) = value AND json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END
                   AS body
        FROM (SELECT *, decode(value, 'ignore') AS text FROM manifest_log)
    )
),
ready_messages AS (SELECT * FROM messages WHERE status = 'ready_for_processing'),
subscribed_messages AS (SELECT * FROM ready_messages WHERE topic IN (SELECT topic FROM cameras)),
announced_videos AS (
    SELECT camera, date, period, camera || '_' || date || '_' || period AS video_id, min(logged_at) AS announced_at
    FROM subscribed_messages
    WHERE camera IS NOT NULL AND date IS NOT NULL AND period IS NOT NULL
    GROUP BY ALL
),
raw_boxes AS (
    SELECT video_id, frame_id, box_no::INT AS box_no, v[1] AS x_min, v[2] AS y_min, v[3] AS x_max, v[4] AS y_max,
           CASE WHEN len(v) = 7 THEN v[5] ELSE 'NaN'::FLOAT END AS track_id, v[-2] AS conf,
           class_name, len(v) = 7 AS is_tracked
    FROM (
        SELECT video_id, frame_id, unnest(raw) AS v, generate_subscripts(raw, 1) - 1 AS box_no
        FROM (SELECT DISTINCT * FROM tracker_frames)
    )
    LEFT JOIN object_classes ON class_id = trunc(v[-1])
    WHERE len(v) IN (6, 7)
),
raw_moves AS (
    SELECT *,
           coalesce((x_min + x_max)::DOUBLE / 2 - lag((x_min + x_max)::DOUBLE / 2) OVER track, 0) AS x_delta,
           coalesce((y_min + y_max)::DOUBLE / 2 - lag((y_min + y_max)::DOUBLE / 2) OVER track, 0) AS y_delta
    FROM raw_boxes
    WINDOW track AS (PARTITION BY video_id, track_id ORDER BY frame_id, box_no)
),
frames_once AS (SELECT DISTINCT * FROM nested_frames),
nested_boxes AS (
    SELECT video_id, timestamp, frame_id, box_no::INT AS box_no, box.*
    FROM (SELECT *, unnest(detections) AS box, generate_subscripts(detections, 1) - 1 AS box_no FROM frames_once)
    WHERE box IS NOT NULL
),
nested_moves AS (
    SELECT *,
           CASE WHEN lag(x) OVER track IS NULL THEN 0 ELSE x - lag(x) OVER track END AS x_delta,
           CASE WHEN lag(y) OVER track IS NULL THEN 0 ELSE y - lag(y) OVER track END AS y_delta,
           pieces[2] AS date, pieces[1] AS camera,
           CASE WHEN len(pieces) > 2 THEN array_to_string(pieces[3:], '_') END AS period
    FROM (
        SELECT *, (x_min + x_max)::DOUBLE / 2 AS x, (y_min + y_max)::DOUBLE / 2 AS y,
               string_split(video_id, '_') AS pieces
        FROM nested_boxes WHERE track_id IS NOT NULL
    )
    WINDOW track AS (PARTITION BY video_id, track_id ORDER BY frame_id, box_no)
),
tracked AS (
    SELECT *, CASE WHEN isfinite(x_velocity) AND isfinite(y_velocity) THEN sqrt(x_velocity ** 2 + y_velocity ** 2) END
               AS speed
    FROM detections WHERE NOT isnan(track_id)
),
placed AS (
    SELECT *, (x_min::DOUBLE + x_max) / 2 AS x, (y_min::DOUBLE + y_max) / 2 AS y
    FROM tracked WHERE isfinite(x_min) AND isfinite(y_min) AND isfinite(x_max) AND isfinite(y_max)
),
positions AS (SELECT video_id, track_id, frame_id, avg(x) AS x, avg(y) AS y FROM placed GROUP BY ALL),
steps AS (
    SELECT *, frame_id - lag(frame_id) OVER track AS gap, lag(x) OVER track AS x_before, lag(y) OVER track AS y_before,
           sqrt((x - x_before) ** 2 + (y - y_before) ** 2) AS distance
    FROM positions
    WINDOW track AS (PARTITION BY video_id, track_id ORDER BY frame_id)
),
camera_tracks AS (
    SELECT camera, video_id, track_id, count(*) AS frames_seen, max(frame_id) - min(frame_id) AS frames,
           arg_min(x, frame_id) AS x_first, arg_min(y, frame_id) AS y_first,
           arg_max(x, frame_id) AS x_last, arg_max(y, frame_id) AS y_last
    FROM (SELECT camera, video_id, track_id, frame_id, avg(x) AS x, avg(y) AS y FROM placed WHERE camera IS NOT NULL
          GROUP BY ALL)
    GROUP BY ALL
),
traffic AS (
    SELECT date, camera, period, class_name, count(DISTINCT track_id) AS vehicle_count,
           CASE WHEN abs(avg(x_velocity)) < 1e-12 THEN 0 ELSE avg(x_velocity) END AS avg_x_velocity,
           CASE WHEN abs(avg(y_velocity)) < 1e-12 THEN 0 ELSE avg(y_velocity) END AS avg_y_velocity,
           count(DISTINCT frame_id) AS frame_count,
           vehicle_count / frame_count AS density_score, vehicle_count / nullif(avg_x_velocity, 0) AS congestion_score
    FROM detections WHERE period IN (FROM periods)
    GROUP BY date, camera, period, class_name
),
latest AS (
    SELECT * FROM summary_history
    QUALIFY row_number() OVER (PARTITION BY date, camera, period, class_name ORDER BY timestamp DESC) = 1
),
expected_fields AS (
    SELECT unnest(['video_id', 'timestamp', 'frame_id', 'x_min', 'y_min', 'x_max', 'y_max', 'track_id', 'confiance',
                   'class_name', 'x_delta', 'y_delta', 'x_velocity', 'y_velocity']) AS name,
           unnest(['string', 'string', 'int', 'float', 'float', 'float', 'float', 'float', 'float',
                   'string', 'double', 'double', 'double', 'double']) AS type,
           true AS nullable, unnest(range(1, 15)) AS place
),
day_contents AS (
    SELECT date, count(*) AS row_count,
           coalesce(list(DISTINCT camera ORDER BY camera) FILTER (camera IS NOT NULL), []) AS cameras,
           coalesce(list(DISTINCT period ORDER BY period) FILTER (period IS NOT NULL), []) AS periods,
           CASE WHEN bool_or(camera IS NULL OR camera NOT IN (SELECT camera FROM cameras)) THEN 'camera'
                WHEN bool_or(period IS NULL OR period NOT IN (FROM periods)) THEN 'period'
                WHEN bool_or(track_id IS NULL) THEN 'null_track_id'
                WHEN bool_or(class_name IS NULL) THEN 'null_class_name' END AS row_fault
    FROM detections GROUP BY date
),
drifted_files AS (
    SELECT path, date FROM stored_files
    WHERE fields IS DISTINCT FROM (SELECT list({'name': name, 'type': type, 'nullable': nullable} ORDER BY place)
                                   FROM expected_fields)
),
drifted_dates AS (SELECT date FROM drifted_files),
day_presence AS (
    SELECT date, coalesce(row_count, 0) AS row_count, coalesce(cameras, []) AS cameras,
           coalesce(periods, []) AS periods,
           list_filter(listed, lambda c: NOT list_contains(coalesce(cameras, []), c)) AS missing_cameras,
           list_filter(['09:00_10:00', '10:00_11:00'], lambda p: NOT list_contains(coalesce(periods, []), p))
               AS missing_periods,
           CASE WHEN row_count IS NULL THEN 'no_data'
                WHEN len(missing_cameras) + len(missing_periods) > 0 THEN 'partial' ELSE 'success' END AS status,
           row_fault
    FROM stored_days LEFT JOIN day_contents USING (date),
         (SELECT coalesce(list(camera ORDER BY camera), []) AS listed FROM cameras)
),
cells AS (
    SELECT date, unnest([
        {'name': 'video_id', 'missing': video_id IS NULL}, {'name': 'timestamp', 'missing': timestamp IS NULL},
        {'name': 'frame_id', 'missing': frame_id IS NULL},
        {'name': 'x_min', 'missing': isnan(x_min)}, {'name': 'y_min', 'missing': isnan(y_min)},
        {'name': 'x_max', 'missing': isnan(x_max)}, {'name': 'y_max', 'missing': isnan(y_max)},
        {'name': 'track_id', 'missing': isnan(track_id)}, {'name': 'confiance', 'missing': isnan(confiance)},
        {'name': 'class_name', 'missing': class_name IS NULL},
        {'name': 'x_delta', 'missing': isnan(x_delta)}, {'name': 'y_delta', 'missing': isnan(y_delta)},
        {'name': 'x_velocity', 'missing': isnan(x_velocity)}, {'name': 'y_velocity', 'missing': isnan(y_velocity)},
        {'name': 'camera', 'missing': camera IS NULL}, {'name': 'period', 'missing': period IS NULL}
    ], recursive := true)
    FROM detections
),
gaps AS (
    SELECT *, list_filter([
        if(video_id IS NULL, 'video_id', NULL), if(timestamp IS NULL, 'timestamp', NULL),
        if(frame_id IS NULL, 'frame_id', NULL),
        if(NOT isnan(x_min), NULL, 'x_min'), if(NOT isnan(y_min), NULL, 'y_min'),
        if(NOT isnan(x_max), NULL, 'x_max'), if(NOT isnan(y_max), NULL, 'y_max'),
        if(NOT isnan(track_id), NULL, 'track_id'), if(NOT isnan(confiance), NULL, 'confiance'),
        if(class_name IS NULL, 'class_name', NULL),
        if(NOT isnan(x_delta), NULL, 'x_delta'), if(NOT isnan(y_delta), NULL, 'y_delta'),
        if(NOT isnan(x_velocity), NULL, 'x_velocity'), if(NOT isnan(y_velocity), NULL, 'y_velocity'),
        if(date IS NULL, 'date', NULL), if(camera IS NULL, 'camera', NULL), if(period IS NULL, 'period', NULL)
    ], lambda name: name IS NOT NULL) AS missing_columns
    FROM detections
),
attempts AS (
    SELECT *, CASE WHEN return_code IS NULL THEN 'lost' WHEN return_code <> 0 THEN 'return_code'
                   WHEN contains(stderr, 'ERROR') OR contains(stderr, 'Exception') THEN 'error_text' END AS cause
    FROM (SELECT DISTINCT * FROM step_logs)
)
