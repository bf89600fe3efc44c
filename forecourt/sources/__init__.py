"""Data sources and sinks: Parquet exports, the data lake, databases, topics and materialized views."""
