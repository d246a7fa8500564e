SELECT date, camera, period, count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes,
       greatest(ceil(sum(size_bytes) / (128 * 1024 * 1024)), 1)::BIGINT AS files_needed,
       count(*) FILTER (path IN (SELECT path FROM drifted_files)) AS drifted_files
FROM stored_files
GROUP BY date, camera, period
HAVING file_count > files_needed
