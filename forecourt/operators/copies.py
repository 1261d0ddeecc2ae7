"""Weighted rows: identical rows stored as one row with their count in a `_copies` column.

Key uniqueness is not enforced, so a join can have a large fan-out. Multiplying the weights gives
the same sums without materializing the rows. Without the column, each row has a weight of 1.
"""

from collections.abc import Mapping
from math import prod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from forecourt.operators.joins import lookup_join
from forecourt.runtime.frames import union_all
from forecourt.runtime.sizing import (
    is_small,
    prepare_join_tables,
    get_shuffle_partitions,
)

ROW_WEIGHT_COL = "_copies"

# Rows with up to _MAX_LOCAL_COPIES copies are expanded without a shuffle. The rest are first
# distributed across all partitions, in chunks of at most _COPIES_PER_CHUNK copies.
_MAX_LOCAL_COPIES = 100
_COPIES_PER_CHUNK = 10_000


def row_weight_sql(df: DataFrame) -> str:
    """Return the SQL expression for each row's weight, which is 1 for an unweighted DataFrame."""
    return ROW_WEIGHT_COL if ROW_WEIGHT_COL in df.columns else "1L"


def collapse_duplicates(df: DataFrame, *columns: str) -> DataFrame:
    """Return one weighted row for each distinct combination of the columns."""
    return df.groupBy(*columns).agg(
        expr(f"sum({row_weight_sql(df)}) AS {ROW_WEIGHT_COL}")
    )


def _expand_without_shuffle(
    df: DataFrame, copies_sql: str = ROW_WEIGHT_COL
) -> DataFrame:
    exploded_df = df.selectExpr(
        "*", f"explode(array_repeat(0, int({copies_sql}))) AS _copy"
    )
    return exploded_df.drop(ROW_WEIGHT_COL, "_copy")


def expand_duplicates(df: DataFrame) -> DataFrame:
    """Expand weighted rows into duplicates, shuffling chunks to balance the work across tasks."""
    chunks_df = df.filter(f"{ROW_WEIGHT_COL} > 0").selectExpr(
        "*",
        f"explode(sequence(0L, {ROW_WEIGHT_COL} - 1, {_COPIES_PER_CHUNK}L)) AS _made",
    )
    # Without the source partition ID, identical rows would all hash to the same partition.
    tagged_df = chunks_df.withColumn("_origin", spark_partition_id())
    chunks_df = tagged_df.repartition(
        get_shuffle_partitions(df), *tagged_df.columns
    ).drop("_origin")
    return _expand_without_shuffle(
        chunks_df, f"least({_COPIES_PER_CHUNK}, {ROW_WEIGHT_COL} - _made)"
    ).drop("_made")


def join_weighted(
    df: DataFrame, tables: Mapping[str, DataFrame], how: str = "inner"
) -> DataFrame:
    """Join weighted tables and multiply the weights. `tables` maps each join key to its table."""
    joined_df, weight_cols = df, []
    for key, lookup_df in prepare_join_tables(df, tables).items():
        weight_cols.append(f"{ROW_WEIGHT_COL}_{key}")
        joined_df = lookup_join(
            joined_df,
            lookup_df.withColumnRenamed(ROW_WEIGHT_COL, weight_cols[-1]),
            key,
            how,
            df,
        )
    product_sql = " * ".join(
        [
            row_weight_sql(df),
            *(f"coalesce({weight_col}, 1)" for weight_col in weight_cols),
        ]
    )
    return joined_df.withColumn(ROW_WEIGHT_COL, expr(product_sql)).drop(*weight_cols)


def join_and_expand(
    df: DataFrame, tables: Mapping[str, DataFrame], how: str = "inner"
) -> DataFrame:
    """Join unweighted rows to weighted tables and expand them, as if joining the original tables.

    Only rows with enough copies to overload a task are shuffled for expansion. Selecting them takes
    a second scan, so for large inputs the maximum weights are checked first to see if any can exist.
    """
    if not tables:
        return df
    tables = prepare_join_tables(df, tables)
    weighted_df = join_weighted(df, tables, how)
    if not is_small(df):
        max_weights_df = union_all(
            lookup_df.agg(F.max(ROW_WEIGHT_COL)) for lookup_df in tables.values()
        )
        if (
            prod(max_weight or 1 for (max_weight,) in max_weights_df.collect())
            <= _MAX_LOCAL_COPIES
        ):
            return _expand_without_shuffle(weighted_df)
    is_low_weight = col(ROW_WEIGHT_COL) <= _MAX_LOCAL_COPIES
    return _expand_without_shuffle(weighted_df.filter(is_low_weight)).unionByName(
        expand_duplicates(weighted_df.filter(~is_low_weight))
    )
