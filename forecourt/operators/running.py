"""Running aggregates over ordered groups of any size.

A window function processes a whole group in one task. To avoid that, rows are range-partitioned
into slices of similar size. Each slice evaluates its own window, and the result is merged with the
aggregate of the group's preceding slices.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    inline,
    least,
    lit,
    spark_partition_id,
    struct,
)

from forecourt.operators.joins import find_hot_keys
from forecourt.runtime.scratch import checkpoint

_SLICE_COL = "_slice"
_WHOLE_COL = "_whole"


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate of `value` whose partial results can be combined with `merge`."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


def total(value: Column | str) -> MergeableAggregate:
    """Return a mergeable sum, which is null if there are no non-null values."""
    return MergeableAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def min_aggregate(value: Column | str) -> MergeableAggregate:
    """Return a mergeable minimum, which is null if there are no non-null values."""
    return MergeableAggregate(value, F.min, least)


def highest(value: Column | str) -> MergeableAggregate:
    """Return a mergeable maximum, which is null if there are no non-null values."""
    return MergeableAggregate(value, F.max, greatest)


def partition_into_slices(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and checkpoint rows for `add_running_aggregates`.

    Group columns must not be null. An empty `group_cols` treats all rows as one group.
    """
    partitioned_df = df.repartitionByRange(*group_cols, *order_cols)
    return checkpoint(
        partitioned_df.withColumns(
            {_SLICE_COL: spark_partition_id(), _WHOLE_COL: lit(0)}
        )
    )


def has_large_group(df: DataFrame, key: str) -> bool:
    """Return whether any value of `key` has enough rows to require `partition_into_slices`."""
    return bool(find_hot_keys(df, col(key)))


def add_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    aggregates: Mapping[str, MergeableAggregate],
    backwards: bool = False,
) -> DataFrame:
    """Add a column per aggregate over the group's preceding rows, excluding the current row.

    `order_cols` sort ascending and must have no ties; `backwards` aggregates the following rows
    instead. Input not prepared by `partition_into_slices` uses a plain window, which suits small
    groups.
    """
    direction = desc if backwards else asc

    def build_preceding_window(
        partition_cols: Sequence[str], sort_cols: Sequence[Column | str]
    ):
        window = Window.partitionBy(*partition_cols).orderBy(*map(direction, sort_cols))
        return window.rowsBetween(Window.unboundedPreceding, -1)

    agg_exprs = {name: agg.aggregate(agg.value) for name, agg in aggregates.items()}
    if _SLICE_COL not in df.columns:
        return df.withColumns(
            {
                name: agg_exprs[name].over(
                    build_preceding_window(group_cols, order_cols)
                )
                for name in aggregates
            }
        )

    # Only a slice's first and last groups can span other slices, so both DataFrames broadcast
    # here have at most two rows per slice.
    group_cols = [_WHOLE_COL, *group_cols]
    group_slice_cols = [*group_cols, _SLICE_COL]
    slice_bounds = array(F.min(struct(*group_cols)), F.max(struct(*group_cols)))
    boundary_groups_df = (
        df.groupBy(_SLICE_COL).agg(slice_bounds.alias("ends")).select(inline("ends"))
    )
    partial_aggs_df = (
        df.join(broadcast(boundary_groups_df), group_cols, "left_semi")
        .groupBy(*group_slice_cols)
        .agg(*(agg_exprs[name].alias(name) for name in aggregates))
    )
    prefix_exprs = {
        f"_start_{name}": agg.aggregate(name).over(
            build_preceding_window(group_cols, [_SLICE_COL])
        )
        for name, agg in aggregates.items()
    }
    running_exprs = {
        name: agg.merge(
            agg_exprs[name].over(build_preceding_window(group_slice_cols, order_cols)),
            col(f"_start_{name}"),
        )
        for name, agg in aggregates.items()
    }
    joined_df = df.join(
        broadcast(partial_aggs_df.withColumns(prefix_exprs).drop(*aggregates)),
        group_slice_cols,
        "left",
    )
    return joined_df.withColumns(running_exprs).drop(*prefix_exprs)
