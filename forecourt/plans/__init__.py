"""Warehouse pipelines that run several steps in a fixed order."""
