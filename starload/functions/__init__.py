"""Column expressions for parsing the feed. All use Spark built-ins, and none raises on invalid input."""
