"""Tables that reporting tools read directly."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import expr, lag, struct

from forecourt.catalog import FACT, LANDING_TABLES
from forecourt.marts.labels import GEOGRAPHY_JOIN_PATH, flatten
from forecourt.marts.measures import (
    ADDITIVE_MEASURES,
    build_rollup_aggregates,
    build_sale_aggregates,
    with_measures,
    with_month,
)
from forecourt.models.dimensions import rename_to_star_columns
from forecourt.models.fact import Models
from forecourt.models.star import read_star_schema, build_stages_and_dimensions
from forecourt.operators.copies import join_weighted, join_and_expand
from forecourt.runtime.sizing import is_small, prepare_join_tables
from forecourt.sources.files import read_tables
from forecourt.sources.published import publish_folder
from forecourt.sources.warehouse import Warehouse

_FILTERS = {"by_month": "mes_venda", "by_state": "estado_id", "by_type": "tipo"}

# One flag column per grouping set of the filter columns, indexed by `grouping_id`.
_BUYER_FLAGS = [f"first_{grouping_id}" for grouping_id in range(8)]


def _with_buyer_flags(customer_cells: DataFrame) -> DataFrame:
    """Flag one cell per customer and group, for each grouping set of the filter columns.

    The flagged cell is the customer's first in a sort order that keeps the group contiguous. Every
    subset of three columns is a prefix of one of their three rotations, so three window orderings
    cover all eight grouping sets.
    """
    filter_cols = list(_FILTERS.values())
    for offset in range(len(filter_cols)):
        order_cols = filter_cols[offset:] + filter_cols[:offset]
        previous = lag(struct(*order_cols)).over(
            Window.partitionBy("cliente_id").orderBy(*order_cols)
        )
        is_first, grouping_id = "previous IS NULL", 0b111
        flags = {_BUYER_FLAGS[grouping_id]: expr(is_first)}
        for column in order_cols:
            is_first += f" OR previous.{column} IS DISTINCT FROM {column}"
            grouping_id -= 0b100 >> filter_cols.index(column)
            flags[_BUYER_FLAGS[grouping_id]] = expr(is_first)
        customer_cells = (
            customer_cells.withColumn("previous", previous)
            .withColumns(flags)
            .drop("previous")
        )
    return customer_cells


def build_filter_cube(models: Models) -> DataFrame:
    """Compute the measures and exact distinct buyer count for every combination of the filters.

    A distinct count inside a cube would shuffle eight copies of the sales. Counting each customer
    in only one cell per group makes the buyer count additive, so the cube runs on pre-aggregated
    cells instead. The `by_` flags distinguish an unset filter from a filter on a null value.
    """
    lookups = {
        "veiculo_id": flatten(models, ["veiculos"], "tipo"),
        "concessionaria_id": flatten(models, GEOGRAPHY_JOIN_PATH, "estado_id"),
    }
    filter_cols = list(_FILTERS.values())
    sales = with_month(join_weighted(models[FACT], lookups))
    # Pre-aggregate to at most one row per customer and cell, which bounds the window partitions.
    customer_cells = sales.groupBy("cliente_id", *filter_cols).agg(
        *build_sale_aggregates(sales)
    )
    count_exprs = (
        f"count_if({flag} AND cliente_id IS NOT NULL) AS {flag}"
        for flag in _BUYER_FLAGS
    )
    cells = (
        _with_buyer_flags(customer_cells)
        .groupBy(*filter_cols)
        .agg(*build_rollup_aggregates(), *map(expr, count_exprs))
    )
    buyer_sums_sql = ", ".join(f"sum({flag})" for flag in _BUYER_FLAGS)
    cube = cells.cube(*filter_cols).agg(
        *(
            expr(f"grouping({column}) = 0 AS {flag}")
            for flag, column in _FILTERS.items()
        ),
        *build_rollup_aggregates(),
        expr(f"array({buyer_sums_sql})[int(grouping_id())] AS buyers"),
    )
    return with_measures(
        cube.select(*_FILTERS, *filter_cols, *ADDITIVE_MEASURES, "buyers")
    )


def denormalize_sales(models: Models) -> DataFrame:
    """Join every staged sale to its dimension attributes and partition the result by month.

    Unmatched sales are kept with null attributes. Broadcastable lookups are joined after the
    rebalance by month to avoid shuffling their string columns.
    """
    month_sql = (
        "concat(lpad(year(data_venda), 4, '0'), '-', lpad(month(data_venda), 2, '0'))"
    )
    location_cols = ("concessionaria", "nome_cidade", "nome_estado")
    lookups = {
        "cliente_id": flatten(models, ["clientes"], "nome_cliente"),
        "vendedor_id": flatten(models, ["vendedores"], "nome_vendedor"),
        "concessionaria_id": flatten(
            models, GEOGRAPHY_JOIN_PATH, *location_cols, how="left"
        ),
        "veiculo_id": flatten(
            models, ["veiculos"], "nome_veiculo", "tipo", "valor_sugerido"
        ),
    }
    sales = rename_to_star_columns("vendas", models["stg_vendas"]).selectExpr(
        "venda_id",
        "data_venda",
        "valor_venda",
        *lookups,
        f"coalesce({month_sql}, 'unknown') AS mes",
    )
    lookups = prepare_join_tables(sales, lookups)
    large_lookups = {
        key: table for key, table in lookups.items() if not is_small(table)
    }
    small_lookups = {
        key: table for key, table in lookups.items() if key not in large_lookups
    }
    # Rebalancing splits a large month across tasks and writes a small month as a single file.
    rebalanced = join_and_expand(sales, large_lookups, "left").hint("rebalance", "mes")
    return join_and_expand(rebalanced, small_lookups, "left").selectExpr(
        "venda_id",
        "data_venda",
        "valor_venda",
        "nome_veiculo AS veiculo",
        "tipo",
        "valor_sugerido",
        "nome_vendedor AS vendedor",
        "nome_cliente AS cliente",
        "concessionaria",
        "nome_cidade AS cidade",
        "nome_estado AS estado",
        "mes",
    )


def dashboard_cube(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the dashboard cube for every combination of month, state and vehicle type."""
    table = Warehouse(spark, warehouse_dir).table("dashboard_cube")
    return table.replace(build_filter_cube(read_star_schema(spark, data_dir)))


def dashboard_extract(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export denormalized sales to `dashboard_extract` as plain Parquet partitioned by month.

    Each export fully replaces the previous one, so no stale partitions remain.
    """
    sales = denormalize_sales(
        build_stages_and_dimensions(read_tables(spark, data_dir, LANDING_TABLES))
    )
    output_dir = f"{Warehouse(spark, warehouse_dir).root}/dashboard_extract"
    return publish_folder(sales, output_dir, partition_by=["mes"])
