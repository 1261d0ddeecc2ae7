"""As-of join: match each event to the version valid at its timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    spark_partition_id,
    struct,
    when,
)

from forecourt.operators.running import (
    partition_into_slices,
    has_large_group,
    highest,
    add_running_aggregates,
)


def as_of_join(
    events: DataFrame, versions: DataFrame, key: str, time_col: str, valid_from_col: str
) -> DataFrame:
    """Join each event to the latest version of its key that starts at or before the event time.

    Events and versions are unioned into one timeline to avoid a many-to-many join, so a key may
    have many of both. Versions must be non-null and unique on `(key, valid_from_col)`.
    """
    version_cols = [column for column in versions.columns if column != key]
    version = struct(
        valid_from_col, *(column for column in version_cols if column != valid_from_col)
    )
    is_joinable = isnotnull(key) & isnotnull(time_col)
    timeline = (
        versions.select(
            key, col(valid_from_col).alias(time_col), version.alias("_version")
        ).unionByName(events.filter(is_joinable), allowMissingColumns=True)
        # On timestamp ties, versions sort first and events are sliced by their source partition id.
        .withColumn(
            "_turn", when(isnull("_version"), spark_partition_id()).otherwise(-1)
        )
    )
    order_cols = [time_col, "_turn"]
    if has_large_group(timeline, key):
        timeline = partition_into_slices(timeline, [key], order_cols)
    return (
        add_running_aggregates(
            timeline, [key], order_cols, {"_current": highest("_version")}
        )
        .filter("_version IS NULL")
        .select(*events.columns, *(f"_current.{column}" for column in version_cols))
        .unionByName(events.filter(~is_joinable), allowMissingColumns=True)
    )
