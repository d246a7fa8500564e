"""Incremental jobs built on Structured Streaming.

Each job checkpoints its progress to a folder and can be stopped and restarted at any point. By default
it processes the available data and returns; given a trigger interval such as `every="1 minute"`, it keeps running.

Late data is never dropped, so there are no watermarks and state grows with the number of distinct
keys seen. Per-video and per-frame state is stored in RocksDB. Per-box state is stored in partitioned
tables, where each micro-batch reads and rewrites only the affected partitions.
"""
