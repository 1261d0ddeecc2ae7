"""Approximate metrics that shuffle compact sketches instead of sales rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    year,
)

from forecourt.analytics.network import dealership_states
from forecourt.catalog import SALE_DIMENSIONS, get_landing_key
from forecourt.functions import month_number, month_start, to_money, wall_clock
from forecourt.marts.labels import GEOGRAPHY_JOIN_PATH
from forecourt.operators.joins import lookup_join
from forecourt.operators.sketches import (
    REGISTER_BITS,
    approximate_quantiles,
    build_hll_sketches,
    find_frequent_values,
)
from forecourt.sources.files import read_table, read_tables
from forecourt.sources.warehouse import Warehouse

_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_customers_by_state(sales_df: DataFrame, states_df: DataFrame) -> DataFrame:
    """Estimate the distinct customer count per state and year."""
    purchases_df = sales_df.dropna(subset=["id_clientes", "data_venda"]).selectExpr(
        "id_concessionarias", "id_clientes", "year(data_venda) AS sale_year"
    )
    with_state_df = lookup_join(purchases_df, states_df, "id_concessionarias")
    return build_hll_sketches(
        with_state_df, ["estado_id", "sale_year"], "id_clientes"
    ).selectExpr(
        "estado_id",
        "sale_year",
        "rows AS sale_rows",
        "hll_sketch_estimate(sketch) AS buyers_estimate",
    )


def build_monthly_customer_sketches(sales_df: DataFrame) -> DataFrame:
    """Build an HLL sketch of customers (at most 16 KiB) per dealership and month."""
    return (
        sales_df.dropna(subset=["id_concessionarias", "id_clientes", "data_venda"])
        .groupBy(
            expr("id_concessionarias AS concessionaria_id"),
            month_start("data_venda").alias("mes_venda"),
        )
        .agg(
            expr("count(*) AS sale_rows"),
            hll_sketch_agg("id_clientes", REGISTER_BITS).alias("sketch"),
        )
    )


def estimate_rolling_customers(sketches_df: DataFrame) -> DataFrame:
    """Estimate monthly and trailing 12-month distinct customer counts per dealership."""
    month_window = Window.partitionBy("concessionaria_id").orderBy(
        month_number("mes_venda")
    )
    rolling_sketch = hll_union_agg("sketch").over(month_window.rangeBetween(-11, 0))
    return sketches_df.withColumns(
        {
            "buyers_month": hll_sketch_estimate("sketch"),
            "buyers_12_months": hll_sketch_estimate(rolling_sketch),
        }
    ).drop("sketch")


def estimate_price_quantiles(sales_df: DataFrame, vehicles_df: DataFrame) -> DataFrame:
    """Estimate quantiles of the amounts paid for each vehicle type and year."""
    amount = to_money("valor_pago").alias("amount")
    amounts_df = sales_df.dropna(subset=["valor_pago", "data_venda"]).select(
        "id_veiculos", year("data_venda").alias("sale_year"), amount
    )
    with_type_df = lookup_join(
        amounts_df, vehicles_df.select("id_veiculos", "tipo").distinct(), "id_veiculos"
    )
    quantiles_df = approximate_quantiles(
        with_type_df, ["tipo", "sale_year"], "amount", _QUANTILES
    )
    return quantiles_df.withColumnRenamed("rows", "priced_sales")


def approx_buyers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct buyers per state and year, with a standard error below 1%."""
    landing_dfs = read_tables(spark, data_dir, ["vendas", *GEOGRAPHY_JOIN_PATH])
    return estimate_customers_by_state(
        landing_dfs["vendas"], dealership_states(landing_dfs)
    )


def approx_rolling_buyers(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    since: datetime | None = None,
) -> DataFrame:
    """Store monthly buyer sketches per dealership, and estimate trailing-year buyers from them.

    If `since` is set, stored sketches for earlier months are reused, so those sales are not needed.
    """
    sales_df = read_table(spark, data_dir, "vendas")
    table = Warehouse(spark, warehouse_dir).table("buyer_sketches")
    if since is None or not table.exists():
        return estimate_rolling_customers(
            table.replace(build_monthly_customer_sketches(sales_df))
        )
    first_month = month_start(wall_clock(since))
    retained_df = table.read().filter(col("mes_venda") < first_month)
    recomputed_df = build_monthly_customer_sketches(
        sales_df.filter(col("data_venda") >= first_month)
    )
    return estimate_rolling_customers(
        table.replace(retained_df.unionByName(recomputed_df))
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sale price quantiles per vehicle type and year, with a rank error within 0.2%."""
    return estimate_price_quantiles(
        *read_tables(spark, data_dir, ["vendas", "veiculos"]).values()
    )


def approx_frequent_keys(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Find the customers, sellers, dealerships and vehicles with at least `share` of all sales."""
    key_columns = [get_landing_key(table) for table in SALE_DIMENSIONS.values()]
    return find_frequent_values(
        read_table(spark, data_dir, "vendas"), key_columns, share
    )
