"""The materialized marts: sales by dealership, month, vehicle, seller and customer.

The monthly mart counts every fact row. The others exclude sales with no matching dimension row, so
their totals can differ; `mart_reconciliation` reports the difference.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc_nulls_first, expr

from forecourt.catalog import FACT
from forecourt.marts.labels import SELLER_JOIN_PATH, GEOGRAPHY_JOIN_PATH
from forecourt.marts.mart import Mart
from forecourt.marts.measures import (
    MONTH,
    build_rollup_aggregates,
    build_sale_aggregates,
    with_measures,
)
from forecourt.models.fact import Models
from forecourt.models.star import FACT_INPUTS, read_star_schema
from forecourt.sources.warehouse import Warehouse

BY_DEALERSHIP = Mart(
    "analise_vendas_concessionaria",
    GEOGRAPHY_JOIN_PATH,
    {
        "id": "concessionaria_id",
        "concessionaria": "concessionaria",
        "cidade": "nome_cidade",
        "estado": "nome_estado",
    },
)
BY_MONTH = Mart("analise_vendas_temporal")
BY_VEHICLE = Mart(
    "analise_vendas_veiculo",
    ("veiculos",),
    {
        "id": "veiculo_id",
        "veiculo": "nome_veiculo",
        "tipo": "tipo",
        "valor_sugerido": "valor_sugerido",
    },
)
# Uses the seller's current dealership, not the dealership where the sale was made.
BY_SELLER = Mart(
    "analise_vendas_vendedor",
    SELLER_JOIN_PATH,
    {
        "id": "vendedor_id",
        "vendedor": "nome_vendedor",
        "concessionaria": "concessionaria",
    },
)
BY_CUSTOMER = Mart(
    "analise_vendas_cliente",
    ("clientes",),
    {"id": "cliente_id", "cliente": "nome_cliente"},
)

# The marts that every warehouse build replaces.
DAILY_MARTS = (BY_DEALERSHIP, BY_MONTH, BY_VEHICLE, BY_SELLER)


def build_customer_mart(models: Models) -> DataFrame:
    """Compute each customer's measures, first and last sale dates and distinct dealership count."""
    fact = models[FACT]
    customer_dealership_totals = fact.groupBy("cliente_id", "concessionaria_id").agg(
        *build_sale_aggregates(fact),
        expr("min(data_venda) AS first_sale"),
        expr("max(data_venda) AS last_sale"),
    )
    totals = customer_dealership_totals.groupBy("cliente_id").agg(
        *build_rollup_aggregates(),
        expr("min(first_sale) AS first_sale"),
        expr("max(last_sale) AS last_sale"),
        expr("count(concessionaria_id) AS dealerships"),
    )
    return with_measures(BY_CUSTOMER.label(totals, models))


def sort_by_revenue(df: DataFrame) -> DataFrame:
    """Sort a mart by descending revenue. Applied on read, as files do not preserve row order."""
    return df.orderBy(desc_nulls_first("faturamento"), "id")


def sort_by_month(df: DataFrame) -> DataFrame:
    """Sort a monthly mart chronologically for display, with undated sales last."""
    return df.orderBy(asc_nulls_last(MONTH))


def _rebuild_mart(warehouse: Warehouse, data_dir: str, mart: Mart) -> DataFrame:
    models = read_star_schema(warehouse.spark, data_dir, {*FACT_INPUTS, *mart.chain})
    return warehouse.table(mart.name).replace(mart.compute(models))


def sales_by_dealership(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the dealership mart, with city and state, and return it sorted by revenue."""
    return sort_by_revenue(
        _rebuild_mart(Warehouse(spark, warehouse_dir), data_dir, BY_DEALERSHIP)
    )


def sales_by_month(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the monthly mart and return it sorted by calendar month, oldest first."""
    return sort_by_month(
        _rebuild_mart(Warehouse(spark, warehouse_dir), data_dir, BY_MONTH)
    )


def sales_by_vehicle(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the vehicle mart, with type and list price, and return it sorted by revenue."""
    return sort_by_revenue(
        _rebuild_mart(Warehouse(spark, warehouse_dir), data_dir, BY_VEHICLE)
    )


def sales_by_seller(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the seller mart, with current dealership, and return it sorted by revenue."""
    return sort_by_revenue(
        _rebuild_mart(Warehouse(spark, warehouse_dir), data_dir, BY_SELLER)
    )


def sales_by_customer(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the customer mart, with first and last purchase dates."""
    table = Warehouse(spark, warehouse_dir).table(BY_CUSTOMER.name)
    return table.replace(
        build_customer_mart(read_star_schema(spark, data_dir, FACT_INPUTS))
    )
