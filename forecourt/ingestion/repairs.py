"""Repairs for cases watermark-based loads miss: deletes, late-arriving rows and duplicates."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, expr, isnotnull, isnull, lit

from forecourt.catalog import EXPORTED_TABLES, get_landing_key
from forecourt.functions import change_time
from forecourt.ingestion.audits import compare_with_source
from forecourt.ingestion.load import Source, open_and_load_warehouse
from forecourt.operators.copies import (
    ROW_WEIGHT_COL,
    collapse_duplicates,
    expand_duplicates,
)
from forecourt.operators.joins import lookup_join
from forecourt.operators.keys import KeySet, find_missing_keys, find_duplicate_keys
from forecourt.operators.latest import latest_per_key
from forecourt.operators.merge import (
    append_rows,
    conform_to_schema,
    delete_by_keys,
    upsert,
    exclude_keys,
)
from forecourt.runtime.frames import union_all
from forecourt.runtime.scratch import checkpoint, checkpoint_with_metrics
from forecourt.runtime.threads import map_concurrently
from forecourt.sources.files import FolderSource
from forecourt.sources.table import Table, repartition_by_key_range
from forecourt.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def purge_deleted(table: Table, source_df: DataFrame, key: str) -> int:
    """Delete landing rows whose key is no longer in the source, and return the number deleted."""
    deleted_count = delete_by_keys(
        table, find_missing_keys(table.read(), source_df, key)
    )
    log.info("%s: %d rows purged", table.path, deleted_count)
    return deleted_count


def backfill_missing(table: Table, source_df: DataFrame, key: str) -> DataFrame:
    """Append source rows whose key is missing from the landing table, and return them as stored."""
    missing_keys = KeySet(find_missing_keys(source_df, table.read(), key))
    return append_rows(
        table, repartition_by_key_range(missing_keys.rows_in(source_df), key), key
    )


def resync(table: Table, source_df: DataFrame, key: str) -> DataFrame:
    """Sync rows with non-null keys to the source in one merge, and return the mismatched keys."""
    landing_df = table.read()
    diff_df, metrics = checkpoint_with_metrics(
        compare_with_source(landing_df, source_df, key), keys=count("*")
    )
    if metrics["keys"]:
        keys_df = diff_df.selectExpr(f"key_value AS {key}")
        updates_df = conform_to_schema(
            KeySet(keys_df).rows_in(source_df), landing_df.schema
        )
        upsert(table, repartition_by_key_range(updates_df, key), [key], deletes=keys_df)
    return diff_df


def resync_tables(
    source: Source, warehouse: Warehouse, table_names: Iterable[str]
) -> DataFrame:
    """Resync landing tables concurrently, and count repaired keys by table and mismatch kind."""

    def resync_table(name: str) -> DataFrame:
        repaired_keys_df = resync(
            warehouse.table(name), source.read(name), get_landing_key(name)
        )
        return repaired_keys_df.withColumn("table_name", lit(name))

    repairs_df = union_all(
        map_concurrently(warehouse.spark, resync_table, table_names).values()
    )
    return repairs_df.groupBy("table_name", "kind").agg(
        expr("count(*) AS keys_repaired"), expr("sum(landed_rows) AS rows_removed")
    )


def deduplicate(table: Table, discard_table: Table, key: str) -> DataFrame:
    """Keep the latest row per key, and move duplicates and null-key rows to `discard_table`.

    Returns the duplicate keys with their counts. Discarded rows are written first, along with their
    source table version, so retrying an interrupted run neither loses nor duplicates rows.
    """
    snapshot = table.snapshot()
    landing_df = snapshot.read()
    duplicate_counts_df = checkpoint(find_duplicate_keys(landing_df, key))
    duplicate_keys = KeySet(duplicate_counts_df.select(key))
    duplicates_df = checkpoint(
        collapse_duplicates(duplicate_keys.rows_in(landing_df), *landing_df.columns)
    )
    latest_df = latest_per_key(
        duplicates_df.drop(ROW_WEIGHT_COL), [key], [change_time()]
    )

    if discard_table.note("taken_from") != snapshot.version:
        weighted_df = duplicates_df.unionByName(
            latest_df.withColumn(ROW_WEIGHT_COL, lit(-1))
        )
        superseded_df = expand_duplicates(
            collapse_duplicates(weighted_df, *landing_df.columns)
        )
        null_key_df = landing_df.filter(isnull(key))
        append_rows(
            discard_table,
            superseded_df.unionByName(null_key_df),
            taken_from=snapshot.version,
        )

    unique_df = exclude_keys(landing_df.filter(isnotnull(key)), duplicate_keys)
    table.replace(unique_df.unionByName(latest_df), key, **snapshot.notes)
    return duplicate_counts_df


def purge_deleted_sales(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Propagate source deletes to the sales landing table, and return the updated table."""
    table = Warehouse(spark, warehouse_dir).seed(data_dir, ["vendas"]).table("vendas")
    purge_deleted(table, FolderSource(spark, data_dir).read("vendas"), "id_vendas")
    return table.read()


def backfill_missing_sales(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load sales, then append and return the late-arriving rows that incremental loads missed."""
    table = open_and_load_warehouse(spark, data_dir, warehouse_dir, "vendas").table(
        "vendas"
    )
    return backfill_missing(
        table, FolderSource(spark, data_dir).read("vendas"), "id_vendas"
    )


def resync_landing_tables(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fully resync sales, customers and sellers with the source, ignoring their watermarks.

    This recovers backdated updates and updates hidden by a future-dated watermark. Only folders
    with a mismatched key are rewritten. Returns repaired key counts by table and mismatch kind.
    """
    warehouse = Warehouse(spark, warehouse_dir).seed(data_dir, EXPORTED_TABLES)
    return resync_tables(FolderSource(spark, data_dir), warehouse, EXPORTED_TABLES)


def deduplicate_landing_sales(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate landing sales, and return each sale with its original row count in `copies`."""
    warehouse = Warehouse(spark, warehouse_dir).seed(data_dir, ["vendas"])
    table = warehouse.table("vendas")
    duplicate_counts_df = deduplicate(
        table, warehouse.table("discarded_vendas"), "id_vendas"
    )
    with_counts_df = lookup_join(table.read(), duplicate_counts_df, "id_vendas", "left")
    return with_counts_df.withColumn("copies", coalesce(ROW_WEIGHT_COL, lit(1))).drop(
        ROW_WEIGHT_COL
    )
