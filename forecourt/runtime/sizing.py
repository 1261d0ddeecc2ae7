"""Size checks for choosing between a simple plan and a skew-resistant one.

All checks compare against `spark.sql.autoBroadcastJoinThreshold`. When it is -1, no input is
considered small and every job uses its large-scale code path.

PySpark has no public API for the size statistics shown by `explain("cost")`, so they are read from
the JVM query plan. That access is confined to this module.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from forecourt.runtime.scratch import checkpoint
from forecourt.runtime.threads import map_concurrently


def get_broadcast_threshold(rows: DataFrame) -> int:
    """Return the session's auto-broadcast join threshold in bytes."""
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_max_input_bytes(rows: DataFrame) -> int:
    """Return the stored size in bytes of the DataFrame's largest input table."""
    inputs = rows._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        inputs.apply(index).stats().sizeInBytes() for index in range(inputs.size())
    )


def is_small(*dfs: DataFrame) -> bool:
    """Return whether all input tables fit the broadcast threshold, making skew negligible."""
    return all(get_max_input_bytes(df) <= get_broadcast_threshold(df) for df in dfs)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the DataFrame's estimated output size is within the broadcast threshold."""
    return (
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= get_broadcast_threshold(rows)
    )


def _is_table_scan(rows: DataFrame) -> bool:
    """Return whether the plan is a plain table scan, with optional projections."""
    plan = rows._jdf.queryExecution().analyzed()
    while plan.nodeName() == "Project":
        plan = plan.child()
    return plan.children().isEmpty()


def checkpoint_for_sizing(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame if its actual size is needed to decide whether to broadcast it.

    Spark estimates a filtered or aggregated table to be as large as its input, even when the result
    is tiny, as is usual for the duplicate keys of a large dimension.
    """
    return rows if _is_table_scan(rows) or fits_broadcast(rows) else checkpoint(rows)


def checkpoint_for_reuse(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame unless it is cheaper to recompute than to write."""
    return rows if is_small(rows) or _is_table_scan(rows) else checkpoint(rows)


def prepare_join_tables(
    rows: DataFrame, tables: Mapping[str, DataFrame]
) -> Mapping[str, DataFrame]:
    """Concurrently checkpoint the tables to be joined to `rows`, as needed for reuse and sizing."""
    if is_small(rows, *tables.values()):
        return tables
    return map_concurrently(
        rows.sparkSession,
        lambda name: checkpoint_for_sizing(checkpoint_for_reuse(tables[name])),
        tables,
    )
