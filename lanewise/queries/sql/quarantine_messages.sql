SELECT topic, log_partition, log_offset,
       coalesce(fault, if(row_number() OVER (PARTITION BY fault, video_path, period, camera, date
                                             ORDER BY logged_at, log_partition, log_offset) = 1, 'accepted', 'repeat'))
                                                 AS outcome,
       video_path
FROM (
    SELECT *, CASE
        WHEN topic NOT IN (SELECT topic FROM cameras) THEN 'unsubscribed'
        WHEN NOT decoded THEN 'undecodable'
        WHEN status IS DISTINCT FROM 'ready_for_processing' THEN 'not_ready'
        WHEN video_path || period || camera || date IS NULL THEN 'missing_field'
        WHEN date NOT IN (SELECT date FROM calendar) THEN 'bad_date'
        WHEN NOT regexp_full_match(period, '([01]\d|2[0-3]):[0-5]\d_([01]\d|2[0-3]):[0-5]\d') THEN 'bad_period'
        WHEN camera <> split_part(topic, '_', 1) THEN 'camera_mismatch' END AS fault
    FROM messages
)
