"""High watermarks that determine which rows a landing table's next incremental load selects."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, expr, lit, when

from forecourt.catalog import LANDING_TABLES, get_landing_key
from forecourt.functions import (
    change_time,
    changed_since,
    latest_wall_clock,
    wall_clock,
)
from forecourt.runtime.frames import create_local_df, union_all
from forecourt.runtime.scratch import checkpoint
from forecourt.sources.files import read_tables
from forecourt.sources.table import Snapshot

LAST_LOAD = datetime(2025, 1, 1)


@dataclass(frozen=True)
class WatermarkPolicy:
    """Safeguards against future-dated change times and late-arriving rows.

    Times later than `not_after` do not advance the time watermark, so a mistyped year cannot hide
    updates. The watermark is moved back by `lookback` to catch rows committed after their change
    time. Reloading a row is idempotent, so the only cost is a larger batch.
    """

    not_after: datetime | None = None
    lookback: timedelta = timedelta(0)


DEFAULT_WATERMARK_POLICY = WatermarkPolicy()


@dataclass(frozen=True)
class Marks:
    """A table's row count and two independent watermarks: maximum key and latest change time."""

    rows: int = 0
    max_id: int | None = None
    max_updated_at: datetime | None = None

    @classmethod
    def of(
        cls,
        landing_df: DataFrame,
        key: str,
        policy: WatermarkPolicy = DEFAULT_WATERMARK_POLICY,
    ) -> "Marks":
        """Compute the watermarks of a DataFrame."""
        valid_change_time = change_time()
        if policy.not_after:
            valid_change_time = when(
                valid_change_time <= wall_clock(policy.not_after), valid_change_time
            )
        stats_df = landing_df.agg(
            count("*"), F.max(key), latest_wall_clock(valid_change_time)
        )
        row_count, max_id, max_updated_at = stats_df.first()
        return cls(
            row_count,
            max_id,
            max_updated_at - policy.lookback if max_updated_at else None,
        )

    @classmethod
    def of_table(
        cls,
        snapshot: Snapshot,
        key: str,
        policy: WatermarkPolicy = DEFAULT_WATERMARK_POLICY,
    ) -> "Marks":
        """Compute a snapshot's watermarks, scanning only the folders that can contain them."""
        pruned_snapshot = snapshot.leading(key, policy.not_after)
        watermarks = cls.of(pruned_snapshot.read(), key, policy)
        return (
            watermarks
            if pruned_snapshot is snapshot
            else replace(watermarks, rows=snapshot.count())
        )

    @property
    def known_up_to(self) -> int:
        """The key above which a row counts as new."""
        return int(self.max_id or 0)

    def is_new(self, key: str) -> Column:
        """Test whether a source row's key is above the key watermark."""
        return col(key) > self.known_up_to

    def is_recent(self) -> Column:
        """Test whether a source row changed at or after the time watermark.

        Rows at the watermark are reloaded, as more may have been written with the same timestamp.
        """
        return changed_since(wall_clock(self.max_updated_at))

    def selects(self, key: str) -> Column:
        """Return the incremental load predicate. Without a time watermark, all rows match."""
        return self.is_new(key) | self.is_recent() if self.max_updated_at else lit(True)

    def reason(self, key: str) -> Column:
        """Return the reason a row was selected: `key`, `time`, `both` or `full`."""
        if not self.max_updated_at:
            return lit("full")
        is_new_key = self.is_new(key)
        return (
            when(is_new_key & self.is_recent(), "both")
            .when(is_new_key, "key")
            .otherwise("time")
        )


def union_keys_and_change_times(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the `table_name`, `id` and `changed_at` of every row of the given landing tables."""
    return union_all(
        df.select(lit(name), get_landing_key(name), change_time()).toDF(
            "table_name", "id", "changed_at"
        )
        for name, df in tables.items()
    )


def compute_table_watermarks(
    tables: Mapping[str, DataFrame], **extra_aggs: Column
) -> DataFrame:
    """Return each table's `row_count`, `max_id` and `max_updated_at`, including empty tables.

    `extra_aggs` are additional aggregates over the columns of `union_keys_and_change_times`.
    """
    change_times_df = union_keys_and_change_times(tables)
    stats_df = change_times_df.groupBy("table_name").agg(
        expr("count(*) AS row_count"),
        expr("CAST(max(id) AS BIGINT) AS max_id"),
        expr("max(changed_at) AS max_updated_at"),
        *(agg_expr.alias(name) for name, agg_expr in extra_aggs.items()),
    )
    table_names_df = create_local_df(
        change_times_df.sparkSession, zip(tables), "table_name string"
    )
    return table_names_df.join(stats_df, "table_name", "left").fillna(0)


def landing_watermarks(
    spark: SparkSession, data_dir: str, *, last_load: datetime = LAST_LOAD
) -> DataFrame:
    """Report each landing table's watermarks, with metrics for checking their reliability.

    A single row with a mistyped future timestamp advances the watermark past every real update, so
    later loads miss them all. `rows_in_future` counts rows with a change time after `last_load`.
    """
    tables = read_tables(spark, data_dir, LANDING_TABLES)
    watermarks_df = checkpoint(
        compute_table_watermarks(
            tables,
            rows_without_time=expr("count_if(changed_at IS NULL)"),
            rows_in_future=count_if(col("changed_at") > wall_clock(last_load)),
        )
    )
    # One row per landing table, so this is small enough to broadcast.
    time_watermarks_df = watermarks_df.selectExpr(
        "table_name", "max_updated_at AS changed_at"
    )
    at_watermark_counts_df = (
        union_keys_and_change_times(tables)
        .join(broadcast(time_watermarks_df), time_watermarks_df.columns, "left_semi")
        .groupBy("table_name")
        .agg(expr("count(*) AS rows_on_mark"))
    )
    return watermarks_df.join(at_watermark_counts_df, "table_name", "left").selectExpr(
        "table_name",
        "row_count",
        "max_id",
        "max_updated_at",
        "coalesce(rows_on_mark, 0) AS rows_on_mark",
        "rows_without_time",
        "rows_in_future",
    )
