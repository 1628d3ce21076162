"""Data quality checks for the feed and the warehouse, run before or after a load."""
