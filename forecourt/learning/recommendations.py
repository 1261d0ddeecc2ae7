"""Next-vehicle recommendations for each customer.

Vehicles are ranked by buyer count within categories (the `shelf` column): one per vehicle type and
one for the whole catalog. A customer is modelled as choosing a type in proportion to their past
purchases, or else the whole catalog, and then choosing a vehicle from it by popularity. The score
is the probability of that choice.

A customer's best recommendations are always the top-ranked vehicles in those categories, excluding
any they own. Only those candidates are scored, so cost scales with purchases, not catalog size.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit, negate, row_number

from forecourt.functions import comparable_text, wall_clock
from forecourt.learning import DEFAULT_CUTOFF
from forecourt.operators.joins import lookup_join
from forecourt.operators.running import (
    partition_into_slices,
    add_running_aggregates,
    total,
)
from forecourt.runtime.scratch import checkpoint
from forecourt.sources.files import read_tables

# Type names are lowercased, so these sentinel values cannot collide with a real type.
_ALL_TYPES = "ALL"
_NO_TYPE = "NONE"

# Weight of catalog-wide popularity, equivalent to this many purchases of one vehicle type.
EXPLORATION_WEIGHT = 1.5


def _get_purchases_by_category(
    sales_df: DataFrame, vehicles_df: DataFrame
) -> DataFrame:
    """Return distinct (customer, vehicle) pairs for known vehicles, with one row per category."""
    vehicle_types_df = vehicles_df.groupBy("id_veiculos").agg(
        coalesce(F.max(comparable_text("tipo")), lit(_NO_TYPE)).alias("type")
    )
    pairs_df = sales_df.select("id_clientes", "id_veiculos").dropna()
    matched_df = checkpoint(
        lookup_join(
            pairs_df.distinct(), vehicle_types_df, "id_veiculos", keys_like=pairs_df
        )
    )
    return matched_df.selectExpr(
        *pairs_df.columns, f"explode(array(type, '{_ALL_TYPES}')) AS shelf"
    )


def _rank_vehicles_by_category(purchases_df: DataFrame) -> DataFrame:
    """Return each vehicle's `position` per category, with its category and overall buyer shares."""
    buyer_counts_df = purchases_df.groupBy("shelf", "id_veiculos").agg(
        expr("count(*) AS buyers")
    )
    order_by = [negate("buyers"), "id_veiculos"]
    sliced_df = partition_into_slices(buyer_counts_df, ["shelf"], order_by)
    category_totals_df = sliced_df.groupBy("shelf").agg(
        expr("sum(buyers) AS shelf_buyers")
    )
    total_buyers = (
        sliced_df.filter(col("shelf") == _ALL_TYPES).agg(F.sum("buyers")).scalar()
    )
    ranked_df = add_running_aggregates(
        sliced_df, ["shelf"], order_by, {"ahead": total(lit(1))}
    )
    return checkpoint(
        lookup_join(ranked_df, category_totals_df, "shelf", keys_like=sliced_df).select(
            "shelf",
            expr("coalesce(ahead, 0) AS position"),
            "id_veiculos",
            expr("buyers / shelf_buyers AS shelf_share"),
            (col("buyers") / total_buyers).alias("range_share"),
        )
    )


def _get_candidate_positions(purchases_df: DataFrame, top_k: int) -> DataFrame:
    """Return the category ranks that can contain one of a customer's `top_k` recommendations."""
    owned_counts_df = purchases_df.groupBy("id_clientes", "shelf").agg(
        expr("count(*) AS owned")
    )
    return owned_counts_df.select(
        "*", F.max("owned").over(Window.partitionBy("id_clientes")).alias("all_owned")
    ).selectExpr("*", f"explode(sequence(0L, owned + {top_k} - 1)) AS position")


def recommend_vehicles(
    sales_df: DataFrame, vehicles_df: DataFrame, top_k: int = 5
) -> DataFrame:
    """Return each customer's `top_k` vehicles among those bought only by other customers."""
    purchases_df = _get_purchases_by_category(sales_df, vehicles_df)
    affinity_sql = f"if(shelf = '{_ALL_TYPES}', 0, owned * shelf_share)"
    score_sql = f"({affinity_sql} + {EXPLORATION_WEIGHT} * range_share) / (all_owned + {EXPLORATION_WEIGHT})"
    key_cols = ["id_clientes", "id_veiculos"]
    candidate_shares_df = lookup_join(
        _get_candidate_positions(purchases_df, top_k),
        _rank_vehicles_by_category(purchases_df),
        ["shelf", "position"],
    )
    owned_df = purchases_df.filter(col("shelf") == _ALL_TYPES)
    candidates_df = (
        candidate_shares_df.selectExpr(*key_cols, f"{score_sql} AS score")
        .unionByName(owned_df.select(*key_cols), allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(expr("max(score) AS score"), expr("bool_or(score IS NULL) AS is_owned"))
        .filter("NOT is_owned")
    )
    rank_window = Window.partitionBy("id_clientes").orderBy(
        desc("score"), "id_veiculos"
    )
    return (
        candidates_df.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_k)
        .selectExpr(
            "id_clientes AS cliente_id", "place", "id_veiculos AS veiculo_id", "score"
        )
    )


def next_vehicle_recommendations(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend five vehicles per customer, based on purchases before the cutoff."""
    sales_df, vehicles_df = read_tables(
        spark, data_dir, ["vendas", "veiculos"]
    ).values()
    return recommend_vehicles(
        sales_df.filter(col("data_venda") < wall_clock(cutoff)), vehicles_df
    )
