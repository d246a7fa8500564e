SELECT topic, log_partition, lag(log_offset) OVER log + 1 AS first_lost, log_offset - 1 AS last_lost,
       last_lost - first_lost + 1 AS lost_count, lag(logged_at) OVER log AS logged_before, logged_at AS logged_after
FROM manifest_log
WINDOW log AS (PARTITION BY topic, log_partition ORDER BY log_offset)
QUALIFY lost_count > 0
