"""Cluster runtime utilities: shared scratch storage, input sizing and concurrent execution."""
