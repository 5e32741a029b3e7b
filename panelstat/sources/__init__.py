"""Table sources and sinks: declared schemas, Parquet tables, delimited text."""
