"""Data sources and sinks: Parquet tables, CSV batches, JDBC and scratch storage."""
