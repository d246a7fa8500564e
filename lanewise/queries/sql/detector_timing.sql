WITH batches AS (
    SELECT ds, words[5]::DOUBLE AS detect_s, words[7]::DOUBLE AS decode_s, words[9]::DOUBLE AS rss_mb
    FROM (
        SELECT ds, regexp_split_to_array(line, '[ =]') AS words
        FROM (SELECT ds, unnest(string_split(stderr, chr(10))) AS line FROM attempts WHERE step = 'preprocess')
        WHERE regexp_full_match(line, 'batch frame=\d+ detect_s=\d+\.\d+ decode_s=\d+\.\d+ rss_mb=\d+\.\d+')
    )
)
SELECT ds, count(*) AS batch_count, avg(detect_s) AS mean_detect_s, avg(decode_s) AS mean_decode_s,
       list(detect_s ORDER BY detect_s)[(95 * count(*) + 99) // 100] AS p95_detect_s, max(rss_mb) AS max_rss_mb,
       16 * count(*) / nullif(sum(detect_s + decode_s), 0) AS frames_per_second
FROM batches GROUP BY ds
