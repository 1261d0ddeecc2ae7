"""Data sources and sinks: Parquet folders, a database and versioned tables."""
