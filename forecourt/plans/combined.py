"""Pipelines that chain several jobs in one warehouse, each reading the previous job's output."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from forecourt.catalog import EXPORTED_TABLES, FACT, LANDING_TABLES
from forecourt.ingestion.load import load_sales_incremental
from forecourt.ingestion.repairs import purge_deleted_sales, resync_tables
from forecourt.marts.refresh import refresh_months
from forecourt.marts.sales import BY_MONTH, BY_SELLER, sort_by_revenue
from forecourt.models.fact import refresh_fact
from forecourt.plans.build import MODELS, build_from_own_tables, ensure_warehouse_built
from forecourt.runtime.frames import create_local_df, union_all
from forecourt.sources.files import FolderSource
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming.upserts import stream_upsert_sales

# Metrics reported by `stream_and_batch_run`: name -> (source table, expression to sum, data type).
_METRICS = {
    "landed_rows": ("vendas", "1", "bigint"),
    "landed_revenue": ("vendas", "valor_pago", "decimal(22,3)"),
    "fact_rows": (FACT, "1", "bigint"),
    "fact_revenue": (FACT, "valor_venda", "decimal(20,2)"),
    "mart_sales": (BY_MONTH.name, "quantidade_vendas", "bigint"),
    "mart_revenue": (BY_MONTH.name, "faturamento", "decimal(20,2)"),
}


def build_selected_models(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    select: Sequence[str] = (BY_SELLER.name, "dim_vendedores"),
) -> DataFrame:
    """Resync the landing tables, rebuild only the selected models, and return the seller mart.

    The default selection relabels the mart after seller transfers, using the existing fact table.
    """
    warehouse = ensure_warehouse_built(
        Warehouse(spark, warehouse_dir).seed(data_dir, LANDING_TABLES)
    )
    resync_tables(FolderSource(spark, data_dir), warehouse, EXPORTED_TABLES)
    build_from_own_tables(warehouse, select)
    return sort_by_revenue(warehouse.read(BY_SELLER.name))


def _collect_metric_inputs(warehouse: Warehouse, step: int) -> DataFrame:
    """Union the unaggregated `_METRICS` values from the current version of each source table."""

    def select_metric_inputs(table: str) -> DataFrame:
        metric_exprs = (
            f"{expr if source_table == table else 'NULL'} AS {name}"
            for name, (source_table, expr, _) in _METRICS.items()
        )
        return warehouse.read(table).selectExpr(f"{step} AS step", *metric_exprs)

    return union_all(
        map(select_metric_inputs, {table for table, *_ in _METRICS.values()})
    )


def stream_and_batch_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the sales change files, run the nightly load and purge, and refresh the fact and mart.

    Returns counts and revenue for the landed sales, fact table and monthly mart after each step.
    """
    warehouse = Warehouse(spark, warehouse_dir).seed(data_dir, LANDING_TABLES)
    job_args = spark, data_dir, warehouse.root

    def merge_fact() -> None:
        snapshot = warehouse.table("vendas").snapshot()
        dimensions = warehouse.read_all(set(MODELS[FACT].reads) - {"stg_vendas"})
        refresh_fact(
            warehouse.table(FACT), snapshot.read(), dimensions, stored_sales=snapshot
        )

    steps = (
        partial(build_from_own_tables, warehouse, incremental_marts=True),
        partial(stream_upsert_sales, *job_args, files_per_batch=files_per_batch),
        merge_fact,
        partial(load_sales_incremental, *job_args),
        partial(purge_deleted_sales, *job_args),
        merge_fact,
        partial(refresh_months, warehouse),
    )
    metric_inputs = {}
    for step_number, step in enumerate(steps, start=1):
        step()
        metric_inputs[step_number] = _collect_metric_inputs(warehouse, step_number)
    totals_df = (
        union_all(metric_inputs.values())
        .groupBy("step")
        .sum(*_METRICS)
        .toDF("step", *_METRICS)
    )
    metric_exprs = (
        f"coalesce({name}, 0)::{dtype} AS {name}"
        for name, (*_, dtype) in _METRICS.items()
    )
    steps_df = create_local_df(spark, zip(metric_inputs), "step int")
    return steps_df.join(totals_df, "step", "left").selectExpr("step", *metric_exprs)
