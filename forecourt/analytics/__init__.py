"""Analytical queries that run directly on the landing tables."""
