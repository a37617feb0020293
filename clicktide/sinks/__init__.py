"""Output sinks: Parquet tables, relational databases and the console."""
