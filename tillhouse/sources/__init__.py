"""Data sources and sinks: CSV, Parquet and JDBC."""
