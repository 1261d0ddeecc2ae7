"""The star schema as lazy DataFrames, for jobs that do not need the materialized tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from forecourt.catalog import FACT, LANDING_TABLES, SALE_DIMENSIONS
from forecourt.models.dimensions import rename_to_star_columns
from forecourt.models.fact import build_weighted_fact
from forecourt.models.stage import stage
from forecourt.sources.files import read_tables

FACT_INPUTS = ("vendas", *SALE_DIMENSIONS.values())


def build_stages_and_dimensions(
    landing_tables: Mapping[str, DataFrame],
) -> dict[str, DataFrame]:
    """Build a `stg_` model for each landing table and a `dim_` model for each master table."""
    models = {f"stg_{table}": stage(table, df) for table, df in landing_tables.items()}
    for table in landing_tables:
        if table != "vendas":
            models[f"dim_{table}"] = rename_to_star_columns(
                table, models[f"stg_{table}"]
            )
    return models


def build_star_schema(landing_tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build all models, keyed by name. The fact model has weighted rows."""
    models = build_stages_and_dimensions(landing_tables)
    return {**models, FACT: build_weighted_fact(landing_tables["vendas"], models)}


def read_star_schema(
    spark: SparkSession, data_dir: str, tables: Iterable[str] = LANDING_TABLES
) -> dict[str, DataFrame]:
    """Build the models from landing tables in `data_dir`. `tables` must include `FACT_INPUTS`."""
    return build_star_schema(read_tables(spark, data_dir, tables))
