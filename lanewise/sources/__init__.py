"""Readers and writers for input tables, message logs, file listings and partitioned tables."""
