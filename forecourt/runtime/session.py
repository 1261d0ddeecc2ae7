"""SparkSession setup for the CLI. The jobs themselves can run in any session."""

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    # A daily run compiles several hundred classes, but the codegen cache defaults to 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    """Return a SparkSession builder with defaults suitable for any cluster size."""
    return SparkSession.builder.appName("forecourt").config(map=_SETTINGS)
