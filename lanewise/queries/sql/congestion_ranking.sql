SELECT date, period, class_name,
       (row_number() OVER (rivals ORDER BY abs(congestion_score) DESC, vehicle_count DESC, camera))::INT AS place,
       camera, congestion_score, vehicle_count, count(*) OVER rivals AS camera_count
FROM latest WHERE camera IS NOT NULL AND isfinite(congestion_score)
WINDOW rivals AS (PARTITION BY date, period, class_name)
QUALIFY place <= 3
