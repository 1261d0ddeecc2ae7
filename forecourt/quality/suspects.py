"""Detect likely duplicate sales and price outliers, which the key checks do not catch."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forecourt.functions import epoch_micros, to_money
from forecourt.operators.joins import lookup_join
from forecourt.operators.median import compute_median_bounds
from forecourt.operators.neighbours import find_lower_neighbours
from forecourt.sources.files import read_table


def find_duplicate_sales(
    sales_df: DataFrame, tolerance: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Return sales that match a lower id on customer, vehicle and amount within a time tolerance.

    `original_id` is the lowest matching id and `matches` is the count. Matching is not transitive.
    """
    match_cols = ["id_clientes", "id_veiculos", "valor_pago"]
    events_df = sales_df.dropna(subset=[*match_cols, "id_vendas", "data_venda"]).select(
        *match_cols,
        col("id_vendas").alias("id"),
        epoch_micros("data_venda").alias("at"),
    )
    duplicates_df = find_lower_neighbours(
        events_df, match_cols, tolerance // timedelta(microseconds=1)
    )
    return duplicates_df.selectExpr(
        "id AS id_vendas", "lowest AS original_id", "neighbours AS matches"
    )


def find_price_outliers(
    sales_df: DataFrame, factor: int = 2, min_samples: int = 5
) -> DataFrame:
    """Return sales priced above `median * factor` or below `median / factor` for their vehicle."""
    amounts_df = sales_df.select(
        "id_vendas", "id_veiculos", to_money("valor_pago").alias("valor_venda")
    )
    medians_df = (
        compute_median_bounds(amounts_df, "id_veiculos", "valor_venda")
        .filter(col("amounts") >= min_samples)
        .selectExpr("id_veiculos", "(lower_middle + upper_middle) * 0.5 AS median")
        .filter("median > 0")
    )
    # Amounts are whole cents, so rounding the bounds inwards to cents does not change the result.
    bounds_df = medians_df.selectExpr(
        "id_veiculos",
        "double(median) AS median_amount",
        f"CAST(ceil(median / {factor}, 2) AS DECIMAL(18,2)) AS least",
        f"CAST(floor(median * {factor}, 2) AS DECIMAL(18,2)) AS most",
    )
    direction = "CASE WHEN valor_venda < least THEN 'low' WHEN valor_venda > most THEN 'high' END"
    return (
        lookup_join(amounts_df, bounds_df, "id_veiculos")
        .selectExpr(*amounts_df.columns, "median_amount", f"{direction} AS direction")
        .filter("direction IS NOT NULL")
    )


def double_entered_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales that were probably entered twice under different ids, within ten minutes."""
    return find_duplicate_sales(read_table(spark, data_dir, "vendas"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag amounts below half or above twice the vehicle's median sale price."""
    return find_price_outliers(read_table(spark, data_dir, "vendas"))
