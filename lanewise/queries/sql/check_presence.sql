SELECT date, status, row_count, cameras, periods, missing_cameras, missing_periods,
       if(row_count > 0, 'validate_schema', 'skip_validation') AS next_step
FROM day_presence
