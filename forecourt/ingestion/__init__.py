"""Ingestion of operational tables into the landing tables, and reconciliation with the source."""
