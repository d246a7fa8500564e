WITH hours AS (
    SELECT camera, period, date, isodow(day) >= 6 AS weekend, sum(vehicle_count)::BIGINT AS vehicle_count
    FROM latest JOIN calendar USING (date) WHERE camera IS NOT NULL GROUP BY ALL
)
SELECT camera, period, date, vehicle_count, usual, greatest(median(abs(vehicle_count - usual)) OVER peers, 1) AS spread,
       (vehicle_count - usual) / spread AS score
FROM (SELECT *, median(vehicle_count::DOUBLE) OVER (PARTITION BY camera, period, weekend) AS usual FROM hours)
WINDOW peers AS (PARTITION BY camera, period, weekend)
QUALIFY count(*) OVER peers >= 8 AND abs(score) >= 5
