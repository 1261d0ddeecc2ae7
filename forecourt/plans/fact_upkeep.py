"""Fact table maintenance jobs: full build, incremental merge, schema evolution and refresh."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forecourt.catalog import FACT
from forecourt.functions import money_sum, month_start
from forecourt.ingestion.load import load_table
from forecourt.marts.refresh import (
    SALES_VERSION,
    in_months,
    refresh_mart,
    refresh_months,
)
from forecourt.marts.sales import BY_MONTH, BY_SELLER, sort_by_revenue
from forecourt.models.fact import KEY, refresh_fact
from forecourt.models.star import FACT_INPUTS, build_stages_and_dimensions
from forecourt.operators.compare import find_mismatched_keys
from forecourt.runtime.threads import run_concurrently
from forecourt.sources.files import FolderSource, read_tables
from forecourt.sources.warehouse import Warehouse


class FactMaintenance:
    """Maintains the fact table and its landing tables, seeding them from `data_dir` if missing."""

    def __init__(self, warehouse: Warehouse, data_dir: str):
        self.warehouse = warehouse.seed(data_dir, FACT_INPUTS)
        self.table = warehouse.table(FACT)
        self._source = FolderSource(warehouse.spark, data_dir)
        self.dimensions = build_stages_and_dimensions(
            warehouse.read_all(FACT_INPUTS[1:])
        )

    def refresh(self, **options) -> DataFrame:
        """Refresh the fact table from the landed sales; see `refresh_fact` for the options."""
        sales_snapshot = self.warehouse.table("vendas").snapshot()
        return refresh_fact(
            self.table,
            sales_snapshot.read(),
            self.dimensions,
            stored_sales=sales_snapshot,
            **options
        )

    def stored(self) -> DataFrame:
        """Return the stored fact table, building it first if it does not exist."""
        return self.table.read() if self.table.exists() else self.refresh()

    def load_and_merge(self, **options) -> DataFrame:
        """Load the day's sales and merge them into the pre-load state of the fact table."""
        tasks = [partial(load_table, self._source, self.warehouse, "vendas")]
        if not self.table.exists():
            pre_load_sales_df = self.warehouse.read("vendas")
            tasks.append(
                partial(refresh_fact, self.table, pre_load_sales_df, self.dimensions)
            )
        run_concurrently(self.warehouse.spark, *tasks)
        return self.refresh(**options)


def anonymous_monthly_layout(fact: DataFrame) -> DataFrame:
    """Drop the customer id, widen the amount's decimal precision and add the month of sale."""
    return fact.drop("cliente_id").withColumns(
        {
            "valor_venda": col("valor_venda").cast("decimal(14,2)"),
            "mes_venda": month_start("data_venda"),
        }
    )


def diff_facts(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the sales that differ between two fact tables, with row counts and amounts in each."""
    amount_aggs = [
        money_sum("valor_venda", "nullif(in_left, 0)").alias("valor_before"),
        money_sum("valor_venda", "nullif(in_right, 0)").alias("valor_after"),
    ]
    return find_mismatched_keys(old_df, new_df, KEY, *amount_aggs).withColumnsRenamed(
        {"left_rows": "rows_before", "right_rows": "rows_after"}
    )


def fact_sales_full(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build `fct_vendas` in full, overwriting any existing table, and return it."""
    landing = read_tables(spark, data_dir, FACT_INPUTS)
    table = Warehouse(spark, warehouse_dir).table(FACT)
    return refresh_fact(
        table,
        landing["vendas"],
        build_stages_and_dimensions(landing),
        full_refresh=True,
    )


def fact_sales_incremental(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the day's sales, merge recent changes into the fact table, and return it."""
    return FactMaintenance(Warehouse(spark, warehouse_dir), data_dir).load_and_merge()


def fact_sales_schema_sync(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Evolve the fact to the anonymous monthly schema during a merge; old rows get a null month."""
    maintenance = FactMaintenance(Warehouse(spark, warehouse_dir), data_dir)
    return maintenance.load_and_merge(reshape=anonymous_monthly_layout)


def fact_sales_full_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the day's sales, run a full refresh, and return the sales where the two differ."""
    maintenance = FactMaintenance(Warehouse(spark, warehouse_dir), data_dir)
    merged_df = maintenance.load_and_merge()
    return diff_facts(merged_df, maintenance.refresh(full_refresh=True))


def sales_by_month_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the day's sales, recompute only the affected months, and return the monthly mart.

    The mart records which fact table version it reflects, so it also picks up merges from other
    jobs and from interrupted runs.
    """
    maintenance = FactMaintenance(Warehouse(spark, warehouse_dir), data_dir)
    mart = maintenance.warehouse.table(BY_MONTH.name)
    if mart.note(SALES_VERSION) is None:
        maintenance.stored()
        refresh_mart(maintenance.warehouse, BY_MONTH, maintenance.dimensions)
    maintenance.load_and_merge()
    refreshed_months = refresh_months(maintenance.warehouse)
    return mart.read().withColumn("refreshed", in_months("mes_venda", refreshed_months))


def sales_by_seller_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the day's sales, and update the seller mart from only the fact rows that changed.

    Nearly every seller is affected each day, so recomputing by group, as for months, is impractical.
    """
    maintenance = FactMaintenance(Warehouse(spark, warehouse_dir), data_dir)
    if not maintenance.table.exists():
        maintenance.refresh()
        refresh_mart(maintenance.warehouse, BY_SELLER, maintenance.dimensions)
    maintenance.load_and_merge()
    return sort_by_revenue(
        refresh_mart(maintenance.warehouse, BY_SELLER, maintenance.dimensions)
    )
