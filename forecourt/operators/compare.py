"""Row-level comparison of two versions of a table, by key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnotnull


def find_mismatched_keys(
    left: DataFrame, right: DataFrame, key: str, *extra_aggs: Column
) -> DataFrame:
    """Return non-null keys whose rows differ, using a null-safe comparison that counts duplicates.

    The result includes `left_rows`, `right_rows` and `extra_aggs`. These aggregate over each key's
    distinct rows, whose occurrence counts are available as `in_left` and `in_right`.
    """
    per_key = (
        left.selectExpr("*", "true AS _left")
        .unionByName(right.selectExpr("*", "false AS _left"))
        .filter(isnotnull(key))
        .groupBy(*left.columns)
        .agg(
            expr("count_if(_left) AS in_left"), expr("count_if(NOT _left) AS in_right")
        )
        .groupBy(key)
        .agg(
            expr("sum(in_left) AS left_rows"),
            expr("sum(in_right) AS right_rows"),
            expr("bool_or(in_left <> in_right) AS differs"),
            *extra_aggs,
        )
    )
    return per_key.filter("differs").drop("differs")
