"""Daily incremental load: extract new and changed rows and upsert them into the landing tables."""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import astuple, dataclass
from datetime import datetime, timedelta
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession

from forecourt.catalog import (
    CREATED_AT,
    EXPORTED_TABLES,
    LANDING_TABLES,
    UPDATED_AT,
    get_landing_key,
)
from forecourt.errors import WarehouseError
from forecourt.ingestion.marks import (
    LAST_LOAD,
    DEFAULT_WATERMARK_POLICY,
    WatermarkPolicy,
    Marks,
    union_keys_and_change_times,
    compute_table_watermarks,
)
from forecourt.operators.keys import count_distinct_keys
from forecourt.operators.merge import BeforePublish, conform_to_schema, upsert
from forecourt.runtime.frames import create_local_df
from forecourt.runtime.threads import try_map_concurrently, map_concurrently
from forecourt.sources.database import DatabaseTarget
from forecourt.sources.files import FolderSource, read_table, require_columns
from forecourt.sources.table import repartition_by_key_range
from forecourt.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class Source(Protocol):
    """Interface to the operational tables, implemented by `FolderSource` and `DatabaseSource`."""

    def read(self, name: str) -> DataFrame:
        """Read a full table."""

    def extract(self, name: str, predicate: Column, key_watermark: int) -> DataFrame:
        """Read the rows matching `predicate`, most of which have a key above `key_watermark`."""


@dataclass(frozen=True)
class LoadResult:
    """Row counts for a single table load."""

    rows_before: int
    rows_loaded: int


class IngestionError(WarehouseError):
    """Some tables failed to load. They are unchanged, and all the others are up to date."""

    def __init__(
        self, failures: Mapping[str, BaseException], loads: Mapping[str, LoadResult]
    ):
        super().__init__(
            "; ".join(f"{name}: {error}" for name, error in failures.items())
        )
        self.failures = failures
        self.loads = loads


def load_table(
    source: Source,
    warehouse: Warehouse,
    name: str,
    guard: WatermarkPolicy = DEFAULT_WATERMARK_POLICY,
    before_publish: BeforePublish | None = None,
) -> LoadResult:
    """Incrementally load one landing table, or run a full load if it does not exist.

    This does not capture deletes, or changes with both an old key and an old or null timestamp.
    `missed_changes` detects those, and the jobs in `repairs` fix them.
    """
    table = warehouse.table(name)
    key = get_landing_key(name)
    snapshot = table.snapshot() if table.exists() else None
    watermarks = Marks() if snapshot is None else Marks.of_table(snapshot, key, guard)
    batch_df = source.extract(name, watermarks.selects(key), watermarks.known_up_to)
    require_columns(batch_df, (key, CREATED_AT, UPDATED_AT), f"The source of {name}")
    if snapshot is not None:
        require_columns(snapshot.read(), batch_df.columns, f"The landing table {name}")
        batch_df = conform_to_schema(batch_df, snapshot.schema)
    result = LoadResult(
        watermarks.rows,
        upsert(
            table,
            repartition_by_key_range(batch_df, key),
            [key],
            before_publish=before_publish,
        ),
    )
    log.info("%s: %d rows loaded", name, result.rows_loaded)
    return result


def ingest(
    source: Source,
    warehouse: Warehouse,
    table_names: Iterable[str] = LANDING_TABLES,
    guard: WatermarkPolicy = DEFAULT_WATERMARK_POLICY,
    before_publish: Mapping[str, BeforePublish] | None = None,
) -> dict[str, LoadResult]:
    """Load tables concurrently. Failures are raised together after all loads have finished.

    `before_publish` maps table names to pre-commit hooks, which get the batch and can abort a load.
    """

    def ingest_table(name: str) -> LoadResult:
        return load_table(
            source, warehouse, name, guard, (before_publish or {}).get(name)
        )

    futures = try_map_concurrently(warehouse.spark, ingest_table, table_names)
    failures = {
        name: error for name, future in futures.items() if (error := future.exception())
    }
    loads = {
        name: future.result()
        for name, future in futures.items()
        if name not in failures
    }
    if failures:
        raise IngestionError(failures, loads) from next(iter(failures.values()))
    return loads


def try_ingest(
    source: Source, warehouse: Warehouse, table_names: Iterable[str] = LANDING_TABLES
) -> tuple[DataFrame, list[str]]:
    """Run `ingest`, catching load failures. Return a per-table report and the tables to retry."""
    try:
        loads, failures = ingest(source, warehouse, table_names), {}
    except IngestionError as error:
        log.error("The load failed for %s", error)
        loads, failures = error.loads, error.failures

    def count_rows(name: str) -> int:
        table = warehouse.table(name)
        return table.snapshot().count() if table.exists() else 0

    report_rows = [
        (name, "loaded", load.rows_loaded, count_rows(name), None)
        for name, load in loads.items()
    ]
    for name, failure in failures.items():
        report_rows.append(
            (name, "failed", None, count_rows(name), f"{name}: {failure}")
        )
    base_schema = "table_name string, status string, rows_loaded long, rows_after long"
    return create_local_df(
        warehouse.spark, report_rows, f"{base_schema}, error_message string"
    ), list(failures)


def build_mirror_hooks(
    target: DatabaseTarget, table_names: Iterable[str]
) -> dict[str, BeforePublish]:
    """Build `ingest` hooks that upsert each batch into a database before the landing table commit.

    If the database write fails, the watermarks do not advance and the next load resends the batch.
    """

    def mirror_batch(name: str, batch_df: DataFrame) -> None:
        target.write(name, batch_df, get_landing_key(name))

    return {name: partial(mirror_batch, name) for name in table_names}


def build_load_report(
    warehouse: Warehouse, loads: Mapping[str, LoadResult]
) -> DataFrame:
    """Report the rows loaded and replaced per table, with its final row count and watermarks."""
    snapshots = map_concurrently(
        warehouse.spark, lambda name: warehouse.table(name).snapshot(), loads
    )
    counts_df = create_local_df(
        warehouse.spark,
        [
            (name, *astuple(load), snapshots[name].count())
            for name, load in loads.items()
        ],
        "table_name string, rows_before bigint, rows_loaded bigint, rows_after bigint",
    )
    watermark_inputs = {
        name: snapshot.leading(get_landing_key(name)).read()
        for name, snapshot in snapshots.items()
    }
    return counts_df.join(
        compute_table_watermarks(watermark_inputs), "table_name"
    ).selectExpr(
        "table_name",
        "rows_loaded",
        "rows_before + rows_loaded - rows_after AS rows_replaced",
        "rows_after",
        "max_id",
        "max_updated_at",
    )


def open_and_load_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, *table_names: str
) -> Warehouse:
    """Open a warehouse, seed the given tables from `data_dir` if needed, and load them."""
    warehouse = Warehouse(spark, warehouse_dir).seed(data_dir, table_names)
    ingest(FolderSource(spark, data_dir), warehouse, table_names)
    return warehouse


def daily_ingestion(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load new and changed rows into all seven landing tables and return a load report."""
    warehouse = Warehouse(spark, warehouse_dir).seed(data_dir, LANDING_TABLES)
    return build_load_report(
        warehouse, ingest(FolderSource(spark, data_dir), warehouse)
    )


def daily_ingestion_guarded(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    last_load: datetime = LAST_LOAD,
    lookback_days: int = 7,
) -> DataFrame:
    """Load sales, customers and sellers, including updates a plain timestamp watermark would miss.

    Landing change timestamps after `last_load` are invalid and excluded from the watermark. The
    load then looks back `lookback_days` from it. Returns the same report as `daily_ingestion`.
    """
    warehouse = Warehouse(spark, warehouse_dir).seed(data_dir, EXPORTED_TABLES)
    policy = WatermarkPolicy(last_load, timedelta(days=lookback_days))
    loads = ingest(FolderSource(spark, data_dir), warehouse, EXPORTED_TABLES, policy)
    return build_load_report(warehouse, loads)


def initial_ingestion(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all seven source tables into an empty warehouse and summarize the stored tables."""
    warehouse = Warehouse(spark, warehouse_dir)
    loads = ingest(FolderSource(spark, data_dir), warehouse)
    landing_dfs = warehouse.read_all(loads)
    summary_df = create_local_df(
        spark,
        [
            (name, ",".join(landing_dfs[name].columns), load.rows_loaded)
            for name, load in loads.items()
        ],
        "table_name string, column_names string, rows_loaded bigint",
    )
    key_counts_df = count_distinct_keys(
        union_keys_and_change_times(landing_dfs), "id", ["table_name"]
    )
    watermarks_df = compute_table_watermarks(landing_dfs).drop("row_count")
    return (
        summary_df.join(key_counts_df, "table_name", "left")
        .fillna(0)
        .join(watermarks_df, "table_name")
    )


def load_sales_incremental(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally load sales and return the landing table."""
    return open_and_load_warehouse(spark, data_dir, warehouse_dir, "vendas").read(
        "vendas"
    )


def load_customers_incremental(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally load customers, preserving raw text, and return the landing table."""
    return open_and_load_warehouse(spark, data_dir, warehouse_dir, "clientes").read(
        "clientes"
    )


def extract_sales_incremental(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the next sales batch for review without loading it, noting why each row was selected."""
    warehouse = Warehouse(spark, warehouse_dir)
    key = get_landing_key("vendas")
    target = warehouse.table("vendas")
    if target.exists():
        watermarks = Marks.of_table(target.snapshot(), key)
    else:
        watermarks = Marks.of(read_table(spark, data_dir, "vendas"), key)
    batch_df = FolderSource(spark, data_dir).extract(
        "vendas", watermarks.selects(key), watermarks.known_up_to
    )
    with_reason_df = repartition_by_key_range(batch_df, key).withColumn(
        "reason", watermarks.reason(key)
    )
    return warehouse.table("extract_vendas").replace(with_reason_df).orderBy(key)
