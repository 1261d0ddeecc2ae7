"""Identity resolution for customers who are registered more than once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from forecourt.functions import comparable_text
from forecourt.operators.components import find_connected_components
from forecourt.operators.joins import lookup_join
from forecourt.runtime.scratch import checkpoint
from forecourt.sources.files import read_table


def _build_identity_edges(customers_df: DataFrame) -> DataFrame:
    """Link each id to the lowest id with the same name and either the same address or dealership.

    Linking to one id per match key yields the same connected components as linking all pairs.
    """
    normalized_df = customers_df.select(
        col("id_clientes").alias("id"),
        comparable_text("cliente").alias("name"),
        comparable_text("endereco").alias("address"),
        "id_concessionarias",
    )
    stack_expr = (
        "stack(2, 'address', address, 'dealership', string(id_concessionarias))"
    )
    match_keys_df = (
        checkpoint(normalized_df)
        .selectExpr("id", "name", f"{stack_expr} AS (kind, place)")
        .dropna()
    )
    match_cols = ["name", "kind", "place"]
    shared_keys_df = (
        match_keys_df.groupBy(*match_cols)
        .agg(expr("min(id) AS first_id"), expr("max(id) AS last_id"))
        .filter("first_id < last_id")
    )
    return lookup_join(
        match_keys_df, shared_keys_df.drop("last_id"), match_cols
    ).select("id", "first_id")


def resolve_identities(customers_df: DataFrame) -> DataFrame:
    """Return each customer id with its cluster id (the lowest connected id) and cluster size."""
    customers_df = customers_df.filter("id_clientes IS NOT NULL")
    components_df = find_connected_components(_build_identity_edges(customers_df))
    sizes_df = components_df.groupBy("root").agg(expr("count(*) + 1 AS size"))
    clusters_df = lookup_join(components_df, sizes_df, "root").unionByName(
        sizes_df.withColumn("node", col("root"))
    )
    ids_df = customers_df.selectExpr("id_clientes AS node").distinct()
    return ids_df.join(clusters_df, "node", "left").selectExpr(
        "node AS cliente_id",
        "coalesce(root, node) AS cluster_id",
        "coalesce(size, 1) AS cluster_size",
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the ids of a person or company that re-registered at another address or dealership."""
    return resolve_identities(read_table(spark, data_dir, "clientes"))
