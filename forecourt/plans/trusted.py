"""A second warehouse containing only the rows that pass every check.

The main warehouse keeps data as entered, so duplicate keys inflate revenue and its marts disagree.
The trusted warehouse enforces unique keys and referential integrity, so all totals reconcile.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from forecourt.catalog import LANDING_TABLES, MASTER_TABLES, get_landing_key
from forecourt.functions import change_time
from forecourt.models.fact import Models
from forecourt.operators.checks import NOT_NULL
from forecourt.operators.keys import KeySet
from forecourt.operators.latest import without_repeated_keys
from forecourt.plans.build import BuildResult, build
from forecourt.quality.rules import CHECKS
from forecourt.sources.files import read_tables
from forecourt.sources.warehouse import Warehouse


def filter_trusted_rows(
    table: str, landing_df: DataFrame, parent_keys: Mapping[str, KeySet]
) -> DataFrame:
    """Keep the latest row per key, then drop orphans and rows with nulls in required columns."""
    required_cols = [
        c.column for c in CHECKS if c.model == f"stg_{table}" and c.kind == NOT_NULL
    ]
    df = without_repeated_keys(landing_df, get_landing_key(table), [change_time()])
    for column in required_cols:
        if column in parent_keys:
            df = parent_keys[column].rows_in(df, keys_like=landing_df)
    return df.dropna(subset=required_cols)


def build_trusted(landing: Models, warehouse: Warehouse) -> BuildResult:
    """Write each landing table's trusted rows, parents first, and build all models from them."""
    trusted_tables, parent_keys = {}, {}
    for table in LANDING_TABLES:
        trusted_tables[table] = warehouse.table(table).replace(
            filter_trusted_rows(table, landing[table], parent_keys)
        )
        if table in MASTER_TABLES:
            key = get_landing_key(table)
            parent_keys[key] = KeySet(trusted_tables[table].select(key))
    # A merge would miss unchanged sales that become valid or invalid when their parent rows change.
    return build(trusted_tables, warehouse, full_refresh=True)


def build_warehouse_trusted(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build and check all models in the `trusted` directory from rows that pass every key check."""
    trusted_warehouse = Warehouse(
        spark, f"{Warehouse(spark, warehouse_dir).root}/trusted"
    )
    result = build_trusted(
        read_tables(spark, data_dir, LANDING_TABLES), trusted_warehouse
    )
    return result.report().select("model", "layer", "row_count", "status")
