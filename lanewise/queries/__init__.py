"""Built-in queries over a data directory. Each takes (spark, data_dir) and returns a DataFrame.

The directory holds the tables defined in `lanewise.sources.datasets`. Jobs that produce output
write to a new scratch lake in the cluster's shared directory, so the data directory is never modified.
"""
