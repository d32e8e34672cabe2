"""Incremental dimension loading on Spark: staging, type 1 and type 2 dimensions, merges, checks and reports."""
