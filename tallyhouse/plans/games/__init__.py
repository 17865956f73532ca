"""The game fact table and reports on box scores and results."""
