"""Physical layout tuning jobs: data skew, bucketing, partitioning and sort order."""
