"""The daily pipeline, and a failure simulation that shows it can be safely restarted."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.catalog import LANDING_TABLES
from forecourt.ingestion.load import IngestionError, Source, ingest, build_load_report
from forecourt.ingestion.marks import (
    DEFAULT_WATERMARK_POLICY,
    WatermarkPolicy,
    compute_table_watermarks,
)
from forecourt.marts.sales import BY_DEALERSHIP, sort_by_revenue
from forecourt.plans.build import BuildResult, build_from_own_tables
from forecourt.plans.fact_upkeep import FactMaintenance
from forecourt.sources.files import FolderSource
from forecourt.sources.warehouse import Warehouse

CHECK_RESULTS = "check_results"


def run_daily_pipeline(
    source: Source,
    warehouse: Warehouse,
    guard: WatermarkPolicy = DEFAULT_WATERMARK_POLICY,
    **build_options: bool
) -> BuildResult:
    """Load the landing tables, build the models, and write the check results.

    Every step derives its remaining work from the stored tables, and each table is updated
    atomically, so rerunning the pipeline recovers from an interruption at any point.
    """
    ingest(source, warehouse, guard=guard)
    result = build_from_own_tables(warehouse, **build_options)
    warehouse.table(CHECK_RESULTS).replace(result.check_results())
    return result


def daily_run(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the daily pipeline, from ingestion to checks, and return the dealership mart.

    A new warehouse is first seeded with the landing tables in `data_dir` and a fact table built
    from them. The fact table is the only model that carries state between daily runs.
    """
    warehouse = Warehouse(spark, warehouse_dir).seed(data_dir, LANDING_TABLES)
    FactMaintenance(warehouse, data_dir).stored()
    result = run_daily_pipeline(FolderSource(spark, data_dir), warehouse)
    return sort_by_revenue(result.models[BY_DEALERSHIP.name])


class SimulatedLoadFailure(Exception):
    """Raised to deliberately abort a load after its data is written but before it is committed."""


def _simulate_load_failure(_: DataFrame) -> None:
    raise SimulatedLoadFailure("stopped for the restart drill")


def daily_ingestion_resume(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Test recovery by aborting the daily load during the sales write and then rerunning it.

    Reports each table's visible row count after the failure, and the result of the rerun.
    """
    source = FolderSource(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir).seed(data_dir, LANDING_TABLES)
    try:
        ingest(source, warehouse, before_publish={"vendas": _simulate_load_failure})
    except IngestionError as error:
        if not all(
            isinstance(failure, SimulatedLoadFailure)
            for failure in error.failures.values()
        ):
            raise
    after_failure_df = compute_table_watermarks(warehouse.read_all(LANDING_TABLES))
    rerun_report_df = build_load_report(warehouse, ingest(source, warehouse))
    return after_failure_df.join(rerun_report_df, "table_name").selectExpr(
        "table_name", "row_count AS rows_at_stop", "rows_loaded", "rows_after"
    )
