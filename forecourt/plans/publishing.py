"""Publish the stored models to stable paths that reporting tools can read directly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from forecourt.catalog import LANDING_TABLES, UPDATED_AT
from forecourt.functions import to_total
from forecourt.plans.build import STORED_MODELS, ensure_warehouse_built
from forecourt.plans.daily import run_daily_pipeline
from forecourt.runtime.frames import create_local_df, union_all
from forecourt.runtime.scratch import checkpoint
from forecourt.runtime.threads import map_concurrently
from forecourt.sources.files import FolderSource
from forecourt.sources.published import publish_folder
from forecourt.sources.warehouse import Warehouse


def publish_models(warehouse: Warehouse, location: str) -> dict[str, DataFrame]:
    """Publish the dimensions, fact table and marts to `<location>/<name>`, and read them back."""
    models = warehouse.read_all(STORED_MODELS)
    return map_concurrently(
        warehouse.spark,
        lambda name: publish_folder(models[name], f"{location}/{name}"),
        models,
    )


def describe_models(models: dict[str, DataFrame]) -> DataFrame:
    """Return the `row_count`, `revenue` and `newest_change` of each `model`."""

    def select_metric_inputs(name: str, df: DataFrame) -> DataFrame:
        amount = next(
            (c for c in ("valor_venda", "faturamento") if c in df.columns), "NULL"
        )
        updated_at = UPDATED_AT if UPDATED_AT in df.columns else "NULL"
        return df.selectExpr(
            f"'{name}' AS model", f"{amount} AS amount", f"{updated_at} AS changed"
        )

    metrics_df = (
        union_all(select_metric_inputs(name, df) for name, df in models.items())
        .groupBy("model")
        .agg(
            expr("count(*) AS row_count"),
            to_total("sum(amount)").alias("revenue"),
            expr("max(changed) AS newest_change"),
        )
    )
    model_names_df = create_local_df(
        metrics_df.sparkSession, zip(models), "model string"
    )
    return model_names_df.join(metrics_df, "model", "left").fillna(0, "row_count")


def publish_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    location: str | None = None,
) -> DataFrame:
    """Publish the models before and after the daily pipeline, and summarize both editions.

    Metrics are computed from the published directories, which are under `published` by default.
    """
    warehouse = ensure_warehouse_built(
        Warehouse(spark, warehouse_dir).seed(data_dir, LANDING_TABLES)
    )

    def publish(edition: int) -> DataFrame:
        published = publish_models(warehouse, location or f"{warehouse.root}/published")
        return checkpoint(
            describe_models(published).selectExpr(f"{edition} AS edition", "*")
        )

    initial_metrics_df = publish(1)
    run_daily_pipeline(FolderSource(spark, data_dir), warehouse)
    return initial_metrics_df.unionByName(publish(2))
