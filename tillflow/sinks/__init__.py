"""Output sinks: topics, Parquet tables and relational databases."""
