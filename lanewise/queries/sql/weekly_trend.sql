WITH daily AS (
    SELECT camera, day, sum(vehicle_count)::BIGINT AS total FROM latest JOIN calendar USING (date)
    WHERE camera IS NOT NULL GROUP BY ALL
)
SELECT today.camera, today.day, today.total AS vehicle_count,
       max(other.total) FILTER (other.day = today.day - 7) AS week_before,
       (today.total - week_before) / nullif(week_before, 0) AS change_ratio,
       avg(other.total) FILTER (other.day > today.day - 7) AS mean_7_days,
       count(*) FILTER (other.day > today.day - 7) AS days_present
FROM daily today JOIN daily other ON other.camera = today.camera AND other.day BETWEEN today.day - 7 AND today.day
GROUP BY today.camera, today.day, today.total
