"""Replay a backlog of daily incremental loads as a single batch.

A daily load selects every incoming row that could advance a watermark, so the watermarks for all
days can be derived from the daily maxima alone. The whole backlog is then filtered at once and the
table is written only once.
"""

from collections.abc import Iterator
from datetime import date
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr

from forecourt.functions import change_time, changed_since
from forecourt.ingestion.marks import Marks
from forecourt.operators.latest import latest_per_key
from forecourt.operators.merge import (
    cluster_by_key,
    conform_to_schema,
    read_rows_by_keys,
    upsert,
)
from forecourt.runtime.frames import create_local_df
from forecourt.runtime.scratch import checkpoint
from forecourt.sources.files import read_table
from forecourt.sources.table import Snapshot, Table
from forecourt.sources.warehouse import Warehouse


class _DailyWatermarks(NamedTuple):
    file_date: date
    rows_offered: int
    before: Marks
    after: Marks


def _null_safe_max(left, right):
    return max((value for value in (left, right) if value is not None), default=None)


def _iter_daily_watermarks(
    incoming_df: DataFrame, watermarks: Marks, key: str
) -> Iterator[_DailyWatermarks]:
    """Yield each day's watermarks in date order, collecting one row of maxima per day."""
    daily_max_df = incoming_df.groupBy("file_date").agg(
        count("*"), F.max(key), F.max(change_time())
    )
    for file_date, row_count, max_key, max_change_time in sorted(
        daily_max_df.collect()
    ):
        if watermarks.max_id is None and max_key <= watermarks.known_up_to:
            # The first key may be below the initial watermark, so only the time filter selects it.
            selected_df = incoming_df.filter(
                (col("file_date") == file_date) & watermarks.selects(key)
            )
            max_key = selected_df.agg(F.max(key)).first()[0]
        next_watermarks = Marks(
            max_id=_null_safe_max(watermarks.max_id, max_key),
            max_updated_at=_null_safe_max(watermarks.max_updated_at, max_change_time),
        )
        yield _DailyWatermarks(file_date, row_count, watermarks, next_watermarks)
        watermarks = next_watermarks


def _filter_by_watermarks(
    incoming_df: DataFrame, daily_watermarks: list[_DailyWatermarks], key: str
) -> DataFrame:
    """Filter rows by their day's starting watermarks, broadcasting one row per day."""
    watermarks_df = create_local_df(
        incoming_df.sparkSession,
        [
            (day.file_date, day.before.known_up_to, day.before.max_updated_at)
            for day in daily_watermarks
        ],
        "file_date date, key_mark bigint, time_mark timestamp_ntz",
    )
    time_watermark = col("time_mark")
    should_load = (
        time_watermark.isNull()
        | (col(key) > col("key_mark"))
        | changed_since(time_watermark)
    )
    return (
        incoming_df.join(broadcast(watermarks_df), "file_date")
        .filter(should_load)
        .select(*incoming_df.columns)
    )


def _compute_daily_load_stats(
    accepted_df: DataFrame, snapshot: Snapshot, key: str
) -> DataFrame:
    """Count rows loaded and net table growth per day. Only a key's first load affects growth."""
    existing_counts_df = (
        read_rows_by_keys(snapshot, accepted_df.select(key)).groupBy(key).count()
    )
    first_loads_df = (
        accepted_df.groupBy(key)
        .agg(expr("min(file_date) AS file_date"))
        .join(existing_counts_df, key, "left")
        .selectExpr("file_date", "0 AS loaded", "1 - coalesce(count, 0) AS growth")
    )
    deltas_df = first_loads_df.union(accepted_df.selectExpr("file_date", "1", "0"))
    return deltas_df.groupBy("file_date").agg(
        expr("sum(loaded) AS loaded"), expr("sum(growth) AS growth")
    )


def replay_loads(table: Table, changes_df: DataFrame, key: str) -> DataFrame:
    """Apply `changes_df` to `table` as if loaded once per `file_date`, and return daily stats."""
    snapshot = table.snapshot()
    watermarks = Marks.of(snapshot.read(), key)
    incoming_df = checkpoint(
        latest_per_key(changes_df, ["file_date", key], ["change_id"])
    )
    daily_watermarks = list(_iter_daily_watermarks(incoming_df, watermarks, key))
    accepted_df = _filter_by_watermarks(incoming_df, daily_watermarks, key)

    daily_stats = _compute_daily_load_stats(accepted_df, snapshot, key).collect()
    loaded_by_date = {row.file_date: row.loaded for row in daily_stats}
    growth_by_date = {row.file_date: row.growth for row in daily_stats}
    cumulative_growth = accumulate(
        growth_by_date.get(day.file_date, 0) for day in daily_watermarks
    )

    latest_df = conform_to_schema(
        latest_per_key(accepted_df, [key], ["file_date"]), snapshot.schema
    )
    upsert(table, cluster_by_key(latest_df, key), [key])
    return create_local_df(
        table.spark,
        [
            (
                day.file_date,
                day.rows_offered,
                loaded_by_date.get(day.file_date, 0),
                watermarks.rows + rows_added,
                day.after.known_up_to,
                day.after.max_updated_at,
            )
            for day, rows_added in zip(daily_watermarks, cumulative_growth, strict=True)
        ],
        "file_date date, rows_offered bigint, rows_loaded bigint, rows_after bigint,"
        " max_id bigint, max_updated_at timestamp_ntz",
    )


def replay_daily_loads(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replay a backlog of sales change files, and return load statistics for each day."""
    table = Warehouse(spark, warehouse_dir).seed(data_dir, ["vendas"]).table("vendas")
    return replay_loads(table, read_table(spark, data_dir, "feed_vendas"), "id_vendas")
