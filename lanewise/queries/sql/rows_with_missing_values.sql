SELECT * FROM gaps WHERE len(missing_columns) > 0
