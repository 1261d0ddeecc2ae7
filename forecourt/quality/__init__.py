"""Data quality checks on keys and amounts, and reports on how violations affect the metrics."""
