"""Equi-joins that handle data skew by broadcasting or salting hot keys."""

from collections.abc import Mapping, Sequence
from math import ceil, log2, sqrt

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from forecourt.runtime.sizing import (
    fits_broadcast,
    get_max_input_bytes,
    is_small,
    get_shuffle_partitions,
    checkpoint_for_sizing,
)

# A key is hot if it would fill half of a shuffle partition by itself.
_HOT_KEYS_PER_PARTITION = 2
_SAMPLE_BYTES_PER_PARTITION = 256 * 1024
_MIN_SAMPLE_FRACTION = 1e-4
_MIN_SAMPLED_ROWS = 50

_FILTERING_JOINS = ("left_semi", "left_anti")


def find_hot_keys(df: DataFrame, key: Column) -> dict:
    """Map each value of `key` that is too frequent for one task to its fraction of the rows.

    Returns at most two keys per shuffle partition. They are estimated from a sample, so they may
    guide partitioning but must never affect query results.
    """
    num_partitions = get_shuffle_partitions(df)
    max_hot_keys = num_partitions * _HOT_KEYS_PER_PARTITION
    fraction = (
        num_partitions * _SAMPLE_BYTES_PER_PARTITION / max(get_max_input_bytes(df), 1)
    )
    fraction = min(max(fraction, _MIN_SAMPLE_FRACTION), 1.0)
    counts_df = (
        df.select(key.alias("key")).sample(fraction, seed=1).groupBy("key").count()
    )
    observation = Observation()
    observed_df = counts_df.observe(
        observation, expr("coalesce(sum(count), 0) AS rows")
    )
    top_keys = observed_df.orderBy(desc("count")).limit(max_hot_keys).collect()
    if not top_keys:
        return {}
    min_count = max(
        observation.get["rows"] / max_hot_keys,
        num_partitions * fraction,
        _MIN_SAMPLED_ROWS,
    )
    return {
        value: count / observation.get["rows"]
        for value, count in top_keys
        if count >= min_count
    }


def _deterministic_salt(df: DataFrame) -> Column:
    """Build a salt from the integer columns, plus the source partition ID to spread duplicates.

    Unlike a random salt, this is stable across task retries.
    """
    id_cols = [
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    ]
    return F.hash(spark_partition_id(), *id_cols)


def _salt_count(
    key: Column, hot_keys: Mapping, other_hot_keys: Mapping, num_partitions: int
) -> Column:
    """Return each hot key's salt count, proportional to its frequency and a power of two.

    A key that is hot on both sides uses a grid of salt pairs, sized to fill the partitions.
    """
    keys_by_salt_count = {}
    for value, frequency in hot_keys.items():
        max_salts = sqrt(num_partitions) if value in other_hot_keys else num_partitions
        target_salts = min(
            frequency * num_partitions * _HOT_KEYS_PER_PARTITION, max_salts
        )
        keys_by_salt_count.setdefault(2 ** ceil(log2(max(target_salts, 2))), []).append(
            value
        )
    count_exprs = (
        when(key.isin(values), count) for count, values in keys_by_salt_count.items()
    )
    return coalesce(*count_exprs, lit(1))


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: list[str],
    how: str,
    keys_like: DataFrame,
    unique: bool,
) -> DataFrame:
    """Join by salting each side's hot keys and replicating the matching rows on the other side.

    Set `unique` to skip hot key detection on `lookup_df` when its keys are known to be unique.
    """
    key_schema = df.select(*on).unionByName(lookup_df.select(*on)).schema
    key_hash = xxhash64(*(col(field.name).cast(field.dataType) for field in key_schema))
    num_partitions = get_shuffle_partitions(df)

    def assign_salt(side_df: DataFrame, num_salts: Column) -> Column:
        return pmod(_deterministic_salt(side_df), num_salts)

    def explode_salts(num_salts: Column) -> Column:
        return explode(sequence(lit(0), num_salts - 1))

    left_hot_keys = find_hot_keys(keys_like, key_hash)
    right_hot_keys = (
        {} if unique else find_hot_keys(lookup_df.dropna(subset=on), key_hash)
    )
    salt_cols = []
    if left_hot_keys:
        salt_count = _salt_count(
            key_hash, left_hot_keys, right_hot_keys, num_partitions
        )
        df = df.withColumn("_row_salt", assign_salt(df, salt_count))
        lookup_df = lookup_df.withColumn("_row_salt", explode_salts(salt_count))
        salt_cols.append("_row_salt")
    if not right_hot_keys:
        return df.join(lookup_df, on + salt_cols, how).drop(*salt_cols)

    salt_count = _salt_count(key_hash, right_hot_keys, left_hot_keys, num_partitions)
    df = df.withColumn("_table_salt", explode_salts(salt_count))
    lookup_df = lookup_df.withColumns(
        {"_table_salt": assign_salt(lookup_df, salt_count), "_found": lit(True)}
    )
    salt_cols.append("_table_salt")
    # A hot lookup key always has a match, so its unmatched replicas are not real outer join rows.
    joined_df = df.join(lookup_df, on + salt_cols, how).filter(
        col("_found") | (salt_count == 1)
    )
    return joined_df.drop("_found", *salt_cols)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Run a skew-aware `df.join(lookup_df, on, how)` for an inner, left, semi or anti join.

    The lookup table is broadcast only if its measured size allows; otherwise a shuffle join salts
    the hot keys. For semi and anti joins, pass distinct keys. In a chain of joins, pass the first
    DataFrame as `keys_like` so that hot key detection does not recompute the earlier joins.
    """
    if how not in ("inner", "left", *_FILTERING_JOINS):
        raise ValueError(f"Unsupported join type: {how}.")
    on = [on] if isinstance(on, str) else list(on)
    if is_small(df, lookup_df):
        return df.join(lookup_df, on, how)
    lookup_df = checkpoint_for_sizing(lookup_df)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), on, how)
    keys_like = df if keys_like is None else keys_like
    return _salted_join(
        df, lookup_df, on, how, keys_like, unique=how in _FILTERING_JOINS
    )


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, key: str, keys_like: DataFrame
) -> DataFrame:
    """Inner-join an aggregate on `key`, reusing the aggregation's partitioning.

    Unlike `lookup_join`, this does not materialize the aggregate first to measure its size.
    """
    if is_small(keys_like):
        return df.join(agg_df, key)
    return _salted_join(df, agg_df, [key], "inner", keys_like, unique=True)
