"""The player dimension: cumulative snapshots, SCD Type 2 history and reports on both."""
