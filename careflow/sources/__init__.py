"""Table sources and sinks: declared schemas, Parquet, CSV, JSON and the request feed."""
