"""Load monthly sales extracts into a star-schema warehouse on Spark, with data quality checks and reports."""

__version__ = "0.1.0"
