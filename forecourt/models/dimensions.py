"""Dimensions: staged master tables with star-schema column names, fully rebuilt on each run."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.catalog import STAR_KEYS
from forecourt.models.stage import stage, load_stage_view
from forecourt.sources.warehouse import Warehouse

# Staging-to-dimension renames for non-key columns.
_COLUMN_RENAMES = {
    "estados": {"estado": "nome_estado"},
    "clientes": {"cliente": "nome_cliente"},
    "veiculos": {"nome": "nome_veiculo", "valor": "valor_sugerido"},
}


def rename_to_star_columns(table: str, staged: DataFrame) -> DataFrame:
    """Rename a staged table's columns to those of its dimension or fact table."""
    return staged.withColumnsRenamed({**STAR_KEYS, **_COLUMN_RENAMES.get(table, {})})


def build_star_rows(table: str, landed: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Clean landed rows and apply the star-schema column names."""
    return rename_to_star_columns(table, stage(table, landed, *passthrough_cols))


def _rebuild_dimension(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, table: str
) -> DataFrame:
    dimension = rename_to_star_columns(table, load_stage_view(spark, data_dir, table))
    return Warehouse(spark, warehouse_dir).table(f"dim_{table}").replace(dimension)


def dim_states(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild `dim_estados` from the landed states."""
    return _rebuild_dimension(spark, data_dir, warehouse_dir, "estados")


def dim_cities(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild `dim_cidades` from the landed cities."""
    return _rebuild_dimension(spark, data_dir, warehouse_dir, "cidades")


def dim_dealerships(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild `dim_concessionarias` from the landed dealerships."""
    return _rebuild_dimension(spark, data_dir, warehouse_dir, "concessionarias")


def dim_sellers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild `dim_vendedores` from the landed sellers."""
    return _rebuild_dimension(spark, data_dir, warehouse_dir, "vendedores")


def dim_customers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild `dim_clientes` from the landed customers."""
    return _rebuild_dimension(spark, data_dir, warehouse_dir, "clientes")


def dim_vehicles(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild `dim_veiculos` from the landed vehicles."""
    return _rebuild_dimension(spark, data_dir, warehouse_dir, "veiculos")
