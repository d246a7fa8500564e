WITH counts AS (
    SELECT camera, date, class_name, count(*) AS n FROM detections WHERE camera IS NOT NULL AND class_name IS NOT NULL
    GROUP BY ALL
),
sides AS (
    SELECT camera, days.date, class_name, coalesce(sum(n) FILTER (counts.date = days.date), 0) AS today,
           coalesce(sum(n) FILTER (counts.date <> days.date), 0) AS others
    FROM (SELECT DISTINCT camera, date FROM counts) days JOIN counts USING (camera) GROUP BY ALL
),
shares AS (
    SELECT *, today / sum(today) OVER day AS share, others / nullif(sum(others) OVER day, 0) AS usual
    FROM sides WINDOW day AS (PARTITION BY camera, date)
)
SELECT camera, date, sum(today)::BIGINT AS box_count, first(class_name ORDER BY today DESC, class_name) AS top_class,
       max(share) AS top_share,
       CASE WHEN sum(abs(share - usual)) / 2 < 1e-12 THEN 0 ELSE sum(abs(share - usual)) / 2 END AS drift
FROM shares GROUP BY camera, date
