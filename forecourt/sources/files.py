"""Readers for file-based tables."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from forecourt.catalog import EXPORTED_TABLES, LANDING_COLUMNS, get_landing_key
from forecourt.errors import MissingColumnError, MissingTableError
from forecourt.runtime import filesystem
from forecourt.runtime.threads import map_concurrently
from forecourt.sources.table import Table


def require_columns(
    df: DataFrame, required_columns: Iterable[str], description: str
) -> None:
    """Raise `MissingColumnError` listing any required columns that are missing."""
    missing = [column for column in required_columns if column not in df.columns]
    if missing:
        raise MissingColumnError(
            f"{description} lacks the columns: {', '.join(missing)}."
        )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` (a file or a folder), falling back to the versioned table `<name>`.

    This lets any job read from either plain Parquet exports or a warehouse.
    """
    parquet_path = f"{data_dir}/{name}.parquet"
    if filesystem.exists(spark, parquet_path):
        df = spark.read.parquet(filesystem.escape_glob(parquet_path))
    elif (table := Table(spark, f"{data_dir}/{name}")).exists():
        df = table.read()
    else:
        raise MissingTableError(f"There is no table {name} in {data_dir}.")
    require_columns(
        df, LANDING_COLUMNS.get(name, ()), f"The table {name} in {data_dir}"
    )
    return df


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read several tables by name, listing their files concurrently."""
    return map_concurrently(
        spark, lambda name: read_table(spark, data_dir, name), names
    )


def export_name(table: str) -> str:
    """Return the export file or folder name for an operational table, without the extension."""
    return f"source_{table}" if table in EXPORTED_TABLES else table


@dataclass(frozen=True)
class FolderSource:
    """A source that reads operational tables from a folder.

    Sales, customers and sellers are exported as `source_<table>.parquet`, with no fallback for a
    missing export. The other tables are manually maintained reference data in `<table>.parquet`,
    where rows with a null key are ignored.
    """

    spark: SparkSession
    data_dir: str

    def read(self, name: str) -> DataFrame:
        """Read a full source table."""
        df = read_table(self.spark, self.data_dir, export_name(name))
        return (
            df
            if name in EXPORTED_TABLES
            else df.filter(isnotnull(get_landing_key(name)))
        )

    def extract(self, name: str, predicate: Column, max_known_key: int) -> DataFrame:
        """Read rows matching `predicate`. Files are split by size, so `max_known_key` is unused."""
        return self.read(name).filter(predicate)
