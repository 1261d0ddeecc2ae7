"""A sales warehouse for a network of car dealerships, built on Apache Spark."""

__version__ = "0.1.0"
