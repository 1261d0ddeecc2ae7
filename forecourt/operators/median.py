"""Exact medians of monetary amounts, without shuffling a whole group to one partition."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from forecourt.operators.joins import lookup_join
from forecourt.runtime.scratch import checkpoint

# A decimal(10,2) falls into one of 200,000 buckets of at most 200,000 possible values each, which
# bounds the size of both windows below regardless of a group's row count.
_BUCKET_WIDTH = 1000


def compute_median_bounds(df: DataFrame, key: str, amount_col: str) -> DataFrame:
    """Return each key's value count (`amounts`) and its `lower_middle` and `upper_middle` values.

    The two are equal for an odd count, and their mean is the median. A histogram first locates the
    buckets containing them, and only those buckets are then counted by value. Nulls are ignored.
    """
    bucketed_df = df.dropna(subset=[key, amount_col]).selectExpr(
        key,
        f"{amount_col} AS value",
        f"bigint({amount_col}) div {_BUCKET_WIDTH} AS band",
    )
    key_window = Window.partitionBy(key)
    median_buckets_df = checkpoint(
        bucketed_df.groupBy(key, "band")
        .count()
        .withColumn("through", F.sum("count").over(key_window.orderBy("band")))
        .withColumn("amounts", F.sum("count").over(key_window))
        .filter("through >= (amounts + 1) div 2 AND through - count <= amounts div 2")
        .selectExpr(key, "band", "amounts", "through - count AS below")
    )
    bucket_window = Window.partitionBy(key, "band").orderBy("value")
    return (
        lookup_join(bucketed_df, median_buckets_df, [key, "band"])
        .groupBy(key, "band", "amounts", "below", "value")
        .count()
        .withColumn("through", col("below") + F.sum("count").over(bucket_window))
        .groupBy(key, "amounts")
        .agg(
            expr(
                "min(value) FILTER (WHERE through >= (amounts + 1) div 2) AS lower_middle"
            ),
            expr("min(value) FILTER (WHERE through > amounts div 2) AS upper_middle"),
        )
    )
