"""Readers and writers: CSV files, the landing folder, Parquet tables and a JDBC database."""
