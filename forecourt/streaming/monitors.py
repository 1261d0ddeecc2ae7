"""Running metrics for the sales feed, deduplicated by `change_id`.

Streaming `dropDuplicates` would shuffle all duplicates of a change to one task and keep a state row
for every change. Instead, both jobs combine duplicates before the shuffle and keep their state in
versioned tables, from which each micro-batch reads only the affected partitions.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, window

from forecourt.catalog import SALE_DIMENSIONS, get_landing_key
from forecourt.functions import change_time
from forecourt.operators.copies import row_weight_sql
from forecourt.operators.keys import bit_mask_sql, bitmap_block_sql
from forecourt.operators.merge import (
    insert_if_absent,
    cluster_by_key,
    read_rows_by_keys,
    read_signed_changes,
    upsert,
)
from forecourt.runtime.scratch import checkpoint
from forecourt.sources.table import Table
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming.feeds import catch_up, read_feed

# Maps each distinct-change count in the ledger to the SQL predicate that selects its changes.
_LEDGER_COUNTS = {
    "changes": "true",
    "late_changes": "date(changed_at) < file_date",
    "untimed_changes": "changed_at IS NULL",
    "null_references": " OR ".join(
        f"{get_landing_key(name)} IS NULL" for name in SALE_DIMENSIONS.values()
    ),
}

_WINDOW_KEYS = ["window_start", "concessionaria_id"]


def delivered_changes(feed_df: DataFrame) -> DataFrame:
    """Aggregate each day's change ids into 64-bit bitmaps. Duplicates set the same bit."""
    bit_mask = bit_mask_sql("change_id")
    bitmap_exprs = (
        f"bit_or(if({predicate}, {bit_mask}, 0)) AS {name}"
        for name, predicate in _LEDGER_COUNTS.items()
    )
    return (
        feed_df.withColumn("changed_at", change_time())
        .groupBy("file_date", expr(f"{bitmap_block_sql('change_id')} AS block"))
        .agg(
            expr("count(*) AS rows_received"),
            *map(expr, bitmap_exprs),
            expr("max(changed_at) AS newest_change"),
        )
    )


def daily_ledger(delivered: DataFrame) -> DataFrame:
    """Count daily rows and distinct changes from optionally weighted `delivered_changes` rows."""
    weight = row_weight_sql(delivered)
    return delivered.groupBy("file_date").agg(
        expr(f"sum(rows_received * {weight}) AS rows_received"),
        *(
            expr(f"sum(bit_count({name}) * {weight}) AS {name}")
            for name in _LEDGER_COUNTS
        ),
        expr("max(newest_change) AS newest_change"),
    )


def dealership_changes(feed_df: DataFrame) -> DataFrame:
    """Select each change's id, dealership, time and correction flag, dropping rows with nulls."""
    return feed_df.select(
        "change_id",
        col("id_concessionarias").alias("concessionaria_id"),
        change_time().alias("changed_at"),
        expr("data_atualizacao IS NOT NULL AS is_correction"),
    ).dropna()


def sliding_activity(changes: DataFrame) -> DataFrame:
    """Count new sales and corrections per dealership in 24-hour windows sliding every 6 hours."""
    return (
        changes.withColumn("window", window("changed_at", "24 hours", "6 hours"))
        .groupBy("concessionaria_id", col("window.start").alias("window_start"))
        .agg(
            expr(f"sum(if(is_correction, 0, {row_weight_sql(changes)})) AS entries"),
            expr(
                f"sum(if(is_correction, {row_weight_sql(changes)}, 0)) AS corrections"
            ),
        )
    )


def _accumulate_metrics(
    table: Table,
    metrics_df: DataFrame,
    keys: Sequence[str],
    agg_funcs: Mapping[str, str],
    **metadata: int,
) -> None:
    """Merge metrics into the stored values by key. `agg_funcs` overrides the default of `sum`."""
    metrics_df = checkpoint(metrics_df)
    metric_columns = [name for name in metrics_df.columns if name not in keys]
    merged_df = (
        metrics_df.unionByName(
            read_rows_by_keys(table.snapshot(), metrics_df.select(*keys))
        )
        .groupBy(*keys)
        .agg(
            *(
                expr(f"{agg_funcs.get(name, 'sum')}({name}) AS {name}")
                for name in metric_columns
            )
        )
    )
    upsert(
        table,
        cluster_by_key(merged_df.select(*metrics_df.columns), keys[0]),
        keys,
        notes=metadata,
    )


def _update_counts_from_journal(
    counts: Table,
    journal: Table,
    compute_counts: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    **agg_funcs: str,
) -> None:
    """Apply new journal inserts and deletes to the counts, or recompute if no delta is available."""
    snapshot = journal.snapshot()
    processed_version = counts.note("journal_version")
    if processed_version == snapshot.version:
        return
    changes = read_signed_changes(journal, processed_version, snapshot)
    if changes is None:
        clustered_df = cluster_by_key(compute_counts(snapshot.read()), keys[0])
        counts.replace(clustered_df, keys[0], journal_version=snapshot.version)
    else:
        _accumulate_metrics(
            counts,
            compute_counts(changes),
            keys,
            agg_funcs,
            journal_version=snapshot.version,
        )


def stream_load_ledger(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a daily ledger of sales feed volume, redeliveries, late changes and missing ids."""
    warehouse = Warehouse(spark, warehouse_dir)
    feed_df = read_feed(spark, data_dir, "feed_vendas", files_per_batch)
    bitmaps = warehouse.table("delivered_changes")
    ledger = warehouse.table("load_ledger")
    bitmaps.create_if_missing(delivered_changes(feed_df).schema)
    ledger.create_if_missing(daily_ledger(bitmaps.read()).schema)
    agg_funcs = {**dict.fromkeys(_LEDGER_COUNTS, "bit_or"), "newest_change": "max"}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if bitmaps.note("batch") != batch_id:
            batch_bitmaps_df = delivered_changes(batch_df)
            _accumulate_metrics(
                bitmaps,
                batch_bitmaps_df,
                ["block", "file_date"],
                agg_funcs,
                batch=batch_id,
            )
        _update_counts_from_journal(
            ledger, bitmaps, daily_ledger, ["file_date"], newest_change="max"
        )

    catch_up(feed_df, warehouse.checkpoint("delivered_changes"), process_batch)
    return ledger.read()


def stream_dealership_activity(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain sliding-window counts of new sales and corrections per dealership to spot spikes."""
    warehouse = Warehouse(spark, warehouse_dir)
    changes = dealership_changes(
        read_feed(spark, data_dir, "feed_vendas", files_per_batch)
    )
    journal = warehouse.table("dealership_changes")
    counts = warehouse.table("dealership_activity")
    counts.create_if_missing(sliding_activity(changes).schema)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        insert_if_absent(journal, batch_df, "change_id")
        _update_counts_from_journal(counts, journal, sliding_activity, _WINDOW_KEYS)

    catch_up(changes, warehouse.checkpoint("dealership_activity"), process_batch)
    return counts.read()
