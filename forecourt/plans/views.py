"""Query and check an existing warehouse without rebuilding it."""

from pyspark.sql import DataFrame

from forecourt.catalog import LANDING_TABLES
from forecourt.errors import MissingTableError
from forecourt.models.stage import register_stage_view
from forecourt.operators.checks import count_failures
from forecourt.quality.rules import CHECKS, MODEL_KEYS
from forecourt.sources.warehouse import Warehouse


def publish_views(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Register a temp view of each stored table's current version, plus the staging views."""
    views = warehouse.read_all(warehouse.table_names())
    if not views:
        raise MissingTableError(f"There are no tables in {warehouse.root}.")
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    landing_names = [name for name in LANDING_TABLES if name in views]
    return views | {
        f"stg_{name}": register_stage_view(name, views[name]) for name in landing_names
    }


def check_stored_models(warehouse: Warehouse) -> DataFrame:
    """Run all checks on the stored models without rebuilding them."""
    models = publish_views(warehouse)
    if missing := [model for model in MODEL_KEYS if model not in models]:
        raise MissingTableError(
            f"{warehouse.root} lacks the models: {', '.join(missing)}."
        )
    return count_failures(models, CHECKS)
