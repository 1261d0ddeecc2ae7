"""Mergeable, bounded-size sketches for distinct counts, quantiles and frequent values."""

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, hll_sketch_agg, spark_partition_id

# 2^14 registers: at most 16 KiB per sketch and a standard error of 0.8%.
REGISTER_BITS = 14

# Each input partition builds its own sketch of a large group. These are first merged into this
# many shards, so that no single task has to read them all.
_NUM_SHARDS = 64

_QUANTILE_STEPS = 1000


def _shard_id() -> Column:
    return (spark_partition_id() % _NUM_SHARDS).alias("lane")


def build_hll_sketches(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return the row count (`rows`) and a HyperLogLog `sketch` for each of a few large groups."""
    shards_df = (
        df.select(*group_cols, value_col, _shard_id())
        .groupBy(*group_cols, "lane")
        .agg(
            expr("count(*) AS rows"),
            hll_sketch_agg(value_col, REGISTER_BITS).alias("sketch"),
        )
    )
    return shards_df.groupBy(*group_cols).agg(
        expr("sum(rows) AS rows"), expr("hll_union_agg(sketch) AS sketch")
    )


def approximate_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return each group's row count (`rows`) and quantiles, with a rank error of at most 0.2%.

    Intended for a few large groups. Each shard is split into equal-frequency buckets, and each
    bucket is represented by its middle value.
    """
    midpoints_sql = ", ".join(
        f"{(bucket + 0.5) / _QUANTILE_STEPS}D" for bucket in range(_QUANTILE_STEPS)
    )
    buckets_df = (
        df.select(*group_cols, value_col, _shard_id())
        .groupBy(*group_cols, "lane")
        .agg(
            expr("count(*) AS rows"),
            expr(
                f"percentile_approx({value_col}, array({midpoints_sql}), {2 * _QUANTILE_STEPS}) AS middles"
            ),
        )
        .selectExpr(*group_cols, "rows", "explode(middles) AS value")
    )
    group_window = Window.partitionBy(*group_cols)
    cumulative_fraction = F.sum("rows").over(group_window.orderBy("value")) / F.sum(
        "rows"
    ).over(group_window)
    quantile_exprs = (
        f"min(if(reached >= {probability}D, value, NULL)) AS {name}"
        for name, probability in quantiles.items()
    )
    return (
        buckets_df.withColumn("reached", cumulative_fraction)
        .groupBy(*group_cols)
        .agg(
            expr(f"sum(rows) DIV {_QUANTILE_STEPS} AS rows"), *map(expr, quantile_exprs)
        )
    )


def build_column_sketches(df: DataFrame) -> DataFrame:
    """Profile every column in one scan, returning per-shard summaries for the caller to merge.

    Each has the column index (`place`), row count (`rows`), non-null count (`filled`) and a
    HyperLogLog `sketch`.
    """
    summaries_sql = ", ".join(
        f"named_struct('place', {index}, 'filled', count(`{name}`), 'sketch',"
        f" hll_sketch_agg(nvl2(`{name}`, xxhash64(`{name}`), NULL), {REGISTER_BITS}))"
        for index, name in enumerate(df.columns)
    )
    return (
        df.select("*", _shard_id())
        .groupBy("lane")
        .agg(expr("count(*) AS rows"), expr(f"array({summaries_sql}) AS summaries"))
        .selectExpr("rows", "inline(summaries)")
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Find heavy hitters in one pass: values in at least `share` of a column's non-null rows.

    The sketch's frequency error is at most `share / 4`. A threshold of `0.75 * share` therefore
    gives no false negatives, and no false positives with a frequency below `share / 2`.
    """
    max_items_tracked = ceil(16 / share)
    top_k = ceil(2 / share)
    accumulate_expr = expr(
        f"approx_top_k_accumulate(value, {max_items_tracked}) AS sketch"
    )
    combine_expr = expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch")
    sketches_df = (
        df.select(*columns, _shard_id())
        .unpivot("lane", list(columns), "column_name", "value")
        .filter("value IS NOT NULL")
        .groupBy("column_name", "lane")
        .agg(expr("count(*) AS rows"), accumulate_expr)
        .groupBy("column_name")
        .agg(expr("sum(rows) AS total_rows"), combine_expr)
    )
    return sketches_df.selectExpr(
        "column_name",
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (key_value, rows_estimate)",
        "total_rows",
    ).filter(col("rows_estimate") >= col("total_rows") * (0.75 * share))
