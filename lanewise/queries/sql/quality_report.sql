SELECT date, 'info' AS section, name AS item, count(*) FILTER (NOT missing) AS n, n / count(*) AS share FROM cells
GROUP BY date, name
UNION ALL
SELECT date, 'missing_rows', 'rows', count(*) FILTER (len(missing_columns) > 0) AS n, n / count(*) FROM gaps
GROUP BY date
UNION ALL
SELECT date, 'class_frequency', class_name, count(*), count(*) / sum(count(*)) OVER (PARTITION BY date)
FROM detections WHERE class_name IS NOT NULL GROUP BY date, class_name
UNION ALL
SELECT date, 'video_id', unnest(pieces), generate_subscripts(pieces, 1), NULL
FROM (SELECT date, string_split(min(video_id), '_') AS pieces FROM detections GROUP BY date)
