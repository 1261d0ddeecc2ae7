"""Exact key operations: membership tests, distinct counts, and missing or duplicate keys.

IDs are assigned sequentially, so consecutive IDs are packed into *blocks* of one row each. This
lets partial aggregation greatly reduce the data before a shuffle, whereas grouping by the key
itself would shuffle every key. Sparse IDs do not benefit, but the overhead is small.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import IntegralType

from forecourt.operators.copies import (
    ROW_WEIGHT_COL,
    collapse_duplicates,
    row_weight_sql,
)
from forecourt.operators.joins import lookup_join
from forecourt.runtime.sizing import (
    fits_broadcast,
    is_small,
    checkpoint_for_reuse,
    checkpoint_for_sizing,
)

# Counting needs a column per key rather than a bit, so these blocks hold fewer keys than a bitmap.
_COUNTED_KEYS = 16


def _is_integral_column(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, IntegralType)


def bitmap_block_sql(key: str) -> str:
    """Return the SQL expression for the index of the 64-bit block containing an integer key."""
    return f"shiftright(bigint({key}), 6)"


def bit_mask_sql(key: str) -> str:
    """Return the SQL expression for a key's bit mask within its block."""
    return f"shiftleft(1L, int(bigint({key}) & 63))"


class KeySet:
    """The distinct non-null keys of a DataFrame, stored as a bitmap in 64-bit blocks.

    Only the first key column is bit-packed, and only if it has an integer type. `span` is that
    column's minimum and maximum value, if the caller already knows them.
    """

    def __init__(self, keys: DataFrame, span: Sequence[int] | None = None):
        self._span = span
        self.first, *self._others = keys.columns
        self._packed = _is_integral_column(keys, self.first)
        self._block = bitmap_block_sql(self.first) if self._packed else self.first
        self._bit = bit_mask_sql(self.first) if self._packed else "1L"
        grouped_keys = self._placed(keys.dropna()).groupBy("_block", *self._others)
        self._blocks = checkpoint_for_sizing(
            checkpoint_for_reuse(
                grouped_keys.agg(expr(f"bit_or({self._bit}) AS _members"))
            )
        )

    @property
    def fits_broadcast(self) -> bool:
        """Whether the set is small enough to broadcast, so membership tests need no shuffle."""
        return fits_broadcast(self._blocks)

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.selectExpr("*", f"{self._block} AS _block")

    def _test(
        self, df: DataFrame, flag_col: str, how: str, keys_like: DataFrame | None
    ) -> DataFrame:
        block_keys_df = None if keys_like is None else self._placed(keys_like)
        joined_df = lookup_join(
            self._placed(df),
            self._blocks,
            ["_block", *self._others],
            how,
            block_keys_df,
        )
        is_member = expr(f"coalesce(_members & {self._bit}, 0) <> 0 AS {flag_col}")
        return joined_df.select(*df.columns, is_member)

    def flag(
        self, df: DataFrame, flag_col: str, keys_like: DataFrame | None = None
    ) -> DataFrame:
        """Add a boolean column marking keys in the set. See `lookup_join` for `keys_like`."""
        return self._test(df, flag_col, "left", keys_like)

    def rows_in(self, df: DataFrame, keys_like: DataFrame | None = None) -> DataFrame:
        """Return the rows whose key is in the set (a semi join)."""
        return (
            self._test(df, "_in_set", "inner", keys_like)
            .filter("_in_set")
            .drop("_in_set")
        )

    def rows_not_in(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is null or not in the set (an anti join)."""
        return self.flag(df, "_in_set").filter("NOT _in_set").drop("_in_set")

    def places_near(self, df: DataFrame, location_col: str) -> DataFrame:
        """Return `location_col` for rows that share a block with a key in the set, once per block.

        Integer keys also get a range filter, so Parquet can skip row groups outside the range.
        The bounds must be literals because Spark does not push down a pair of subqueries.
        """
        if self._packed:
            bound_exprs = "min(_block) * 64", "max(_block) * 64 + 63"
            min_key, max_key = (
                self._span or self._blocks.selectExpr(*bound_exprs).first()
            )
            df = df.filter(col(self.first).between(min_key or 0, max_key or 0))
        key_blocks_df = (
            self._blocks.select("_block").distinct() if self._others else self._blocks
        )
        locations_df = self._placed(df).select("_block", location_col).distinct()
        return locations_df.join(key_blocks_df, "_block", "left_semi").select(
            location_col
        )


def find_missing_keys(df: DataFrame, reference_df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null integer keys in `df` that are missing from `reference_df`."""
    source_bits_df = df.selectExpr(
        f"{bitmap_block_sql(key)} AS block",
        f"{bit_mask_sql(key)} AS own",
        "0L AS other",
    )
    reference_bits_df = reference_df.selectExpr(
        f"{bitmap_block_sql(key)} AS block",
        "0L AS own",
        f"{bit_mask_sql(key)} AS other",
    )
    return (
        source_bits_df.unionByName(reference_bits_df)
        .groupBy("block")
        .agg(expr("bit_or(own) & ~bit_or(other) AS members"))
        .filter("members <> 0")
        .selectExpr("*", "explode(sequence(0, 63)) AS place")
        .filter("bit_get(members, place) = 1")
        .selectExpr(f"shiftleft(block, 6) + place AS {key}")
    )


def count_distinct_keys(
    df: DataFrame, key: str, group_cols: Sequence[str]
) -> DataFrame:
    """Count each group's distinct non-null values of an integer column, as `distinct_keys`."""
    bitmap_agg = expr(f"bit_or({bit_mask_sql(key)}) AS members")
    blocks_df = df.groupBy(*group_cols, expr(bitmap_block_sql(key))).agg(bitmap_agg)
    return blocks_df.groupBy(*group_cols).agg(
        expr("coalesce(sum(bit_count(members)), 0) AS distinct_keys")
    )


def find_duplicate_keys(
    df: DataFrame, key: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the non-null keys that occur more than once in their group, as weighted rows."""
    non_null_df = df.filter(f"{key} IS NOT NULL")
    if is_small(df) or not _is_integral_column(df, key):
        return collapse_duplicates(non_null_df, *group_cols, key).filter(
            f"{ROW_WEIGHT_COL} > 1"
        )
    # Doubles represent counts exactly up to 9e15, and summing them avoids costly overflow checks.
    counts_sql = ", ".join(
        f"bigint(sum(if(({key} & {_COUNTED_KEYS - 1}) = {offset}, double({row_weight_sql(df)}), 0D)))"
        for offset in range(_COUNTED_KEYS)
    )
    return (
        non_null_df.groupBy(*group_cols, expr(f"{key} & -{_COUNTED_KEYS} AS _first"))
        .agg(expr(f"array({counts_sql}) AS _counts"))
        .filter("array_max(_counts) > 1")
        .selectExpr(
            *group_cols, "_first", f"posexplode(_counts) AS (_place, {ROW_WEIGHT_COL})"
        )
        .filter(f"{ROW_WEIGHT_COL} > 1")
        .selectExpr(*group_cols, f"_first + _place AS {key}", ROW_WEIGHT_COL)
    )
