"""Staging views: row-level cleaning of each landing table, without filtering or materializing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trim, upper

from forecourt.catalog import CREATED_AT, LANDING_COLUMNS, UPDATED_AT
from forecourt.functions import change_time, title_case, to_money
from forecourt.sources.files import read_table

# For each table: landing column -> (staged name, cleaning function).
_CLEANING_RULES = {
    "estados": {"estado": ("estado", upper), "sigla": ("sigla", upper)},
    "cidades": {"cidade": ("nome_cidade", title_case)},
    "concessionarias": {"concessionaria": ("concessionaria", title_case)},
    "vendedores": {"nome": ("nome_vendedor", title_case)},
    "clientes": {"cliente": ("cliente", title_case), "endereco": ("endereco", trim)},
    "veiculos": {"valor": ("valor", to_money)},
    "vendas": {"valor_pago": ("valor_venda", to_money)},
}


def stage(table: str, landed: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Clean a landing table and set each row's update timestamp to the time of its last change.

    Columns outside `LANDING_COLUMNS` are dropped unless listed in `passthrough_cols`.
    """
    columns = {column: column for column in LANDING_COLUMNS[table]}
    for column, (staged_name, clean) in _CLEANING_RULES[table].items():
        columns[column] = clean(column).alias(staged_name)
    columns[UPDATED_AT] = change_time().alias(UPDATED_AT)
    if table == "veiculos":
        # Consumers of the vehicle models expect the creation timestamp as the last column.
        columns[CREATED_AT] = columns.pop(CREATED_AT)
    return landed.select(*columns.values(), *passthrough_cols)


def register_stage_view(table: str, landed: DataFrame) -> DataFrame:
    """Clean a landing table and register it as the temporary view `stg_<table>`."""
    staged = stage(table, landed)
    staged.createOrReplaceTempView(f"stg_{table}")
    return staged


def load_stage_view(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Register and return the staging view for a table in `data_dir`."""
    return register_stage_view(table, read_table(spark, data_dir, table))


def stage_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register `stg_estados`: state names and codes in upper case."""
    return load_stage_view(spark, data_dir, "estados")


def stage_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register `stg_cidades`: city names in title case."""
    return load_stage_view(spark, data_dir, "cidades")


def stage_dealerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register `stg_concessionarias`: dealership names in title case."""
    return load_stage_view(spark, data_dir, "concessionarias")


def stage_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register `stg_vendedores`: seller names in title case."""
    return load_stage_view(spark, data_dir, "vendedores")


def stage_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register `stg_clientes`: names in title case and addresses trimmed."""
    return load_stage_view(spark, data_dir, "clientes")


def stage_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register `stg_veiculos`: list prices rounded to cents, names and types unchanged."""
    return load_stage_view(spark, data_dir, "veiculos")


def stage_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register `stg_vendas`: the amount paid, rounded to cents, as `valor_venda`."""
    return load_stage_view(spark, data_dir, "vendas")
