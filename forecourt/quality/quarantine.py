"""Quarantine sales that violate a key constraint, recording the rejection reasons."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from forecourt.catalog import SALE_DIMENSIONS, get_landing_key
from forecourt.functions import to_money
from forecourt.models.star import FACT_INPUTS
from forecourt.operators.keys import KeySet, find_duplicate_keys
from forecourt.runtime.scratch import checkpoint
from forecourt.runtime.sizing import is_small
from forecourt.runtime.threads import map_concurrently
from forecourt.sources.files import read_tables
from forecourt.sources.warehouse import Warehouse


def collect_master_keys(
    spark: SparkSession, master_tables: Mapping[str, DataFrame]
) -> dict[str, KeySet]:
    """Return the vehicle, dealership, seller and customer key sets, by dimension role."""

    def build_key_set(role: str) -> KeySet:
        table = SALE_DIMENSIONS[role]
        return KeySet(master_tables[table].select(get_landing_key(table)))

    return map_concurrently(spark, build_key_set, SALE_DIMENSIONS)


def add_rejection_reasons(
    sales_df: DataFrame,
    master_keys: Mapping[str, KeySet],
    duplicate_keys: KeySet | None = None,
) -> DataFrame:
    """Add `reasons`: a comma-separated list of the rules a sale violates, or null if it is valid.

    `null_id` and `repeated_id` refer to the primary key. `vehicle`, `dealership`, `seller` and
    `customer` indicate a null or unmatched foreign key. No rows are dropped or duplicated.
    """
    flagged_df = sales_df
    conditions = {"null_id": "id_vendas IS NULL"}
    if duplicate_keys is not None:
        flagged_df = duplicate_keys.flag(flagged_df, "is_repeated")
        conditions["repeated_id"] = "is_repeated"
    for role, keys in master_keys.items():
        flagged_df = keys.flag(flagged_df, f"known_{role}", keys_like=sales_df)
        conditions[role] = f"NOT known_{role}"
    reasons_sql = ", ".join(
        f"if({condition}, '{rule}', NULL)" for rule, condition in conditions.items()
    )
    return flagged_df.select(
        *sales_df.columns, expr(f"nullif(concat_ws(',', {reasons_sql}), '') AS reasons")
    )


def quarantine_sales(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Split landed sales into `accepted_vendas` and `quarantine_vendas`; return each one's status."""
    landing = read_tables(spark, data_dir, FACT_INPUTS)
    master_keys = collect_master_keys(spark, landing)
    duplicate_keys = KeySet(
        find_duplicate_keys(landing["vendas"], "id_vendas").select("id_vendas")
    )
    flagged_df = add_rejection_reasons(landing["vendas"], master_keys, duplicate_keys)
    # Validating a large input once per output table is cheaper than a checkpoint, unless it shuffles.
    if is_small(flagged_df) or not all(
        keys.fits_broadcast for keys in (duplicate_keys, *master_keys.values())
    ):
        flagged_df = checkpoint(flagged_df)
    outputs = {
        "accepted_vendas": flagged_df.filter("reasons IS NULL").drop("reasons"),
        "quarantine_vendas": flagged_df.filter("reasons IS NOT NULL"),
    }
    warehouse = Warehouse(spark, warehouse_dir)
    accepted_df, quarantined_df = map_concurrently(
        spark, lambda name: warehouse.table(name).replace(outputs[name]), outputs
    ).values()
    return accepted_df.unionByName(quarantined_df, allowMissingColumns=True).select(
        "id_vendas",
        to_money("valor_pago").alias("valor_venda"),
        expr("reasons IS NULL AS accepted"),
        "reasons",
    )
