"""A collection of versioned tables under one root folder."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from forecourt.catalog import LANDING_TABLES, get_landing_key
from forecourt.runtime import filesystem
from forecourt.runtime.scratch import create_scratch_folder
from forecourt.runtime.threads import map_concurrently
from forecourt.sources.files import read_table
from forecourt.sources.table import Snapshot, Table, repartition_by_key_range


class Warehouse:
    """The tables under `root`. Without a root, the warehouse is deleted on application exit."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.is_trial = root is None
        self.root = create_scratch_folder(spark) if root is None else root

    def table(self, name: str) -> Table:
        """Return a table by name, whether or not it exists yet."""
        return Table(self.spark, f"{self.root}/{name}")

    def table_names(self) -> list[str]:
        """List the tables that have been published."""
        folders = sorted(filesystem.list_names(self.spark, self.root))
        return [name for name in folders if self.table(name).exists()]

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a table."""
        return self.table(name).read()

    def read_all(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Read the latest versions of several tables concurrently."""
        return map_concurrently(self.spark, self.read, names)

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a streaming query."""
        return f"{self.root}/checkpoints/{stream_name}"

    def seed(self, data_dir: str, names: Iterable[str]) -> "Warehouse":
        """Initialize each missing table from the table of the same name in `data_dir`.

        A persistent warehouse copies the data. A temporary one references unpartitioned exports in
        place as the first version, which avoids the copy and is safe because files are immutable.
        """

        def seed_table(name: str) -> None:
            table = self.table(name)
            if table.exists():
                return
            df = read_table(self.spark, data_dir, name)
            export_path = filesystem.qualify_path(
                self.spark, f"{data_dir}/{name}.parquet"
            )
            if self.is_trial and filesystem.is_unpartitioned(self.spark, export_path):
                table.publish(Snapshot(self.spark, df.schema, [export_path]))
            elif name in LANDING_TABLES:
                table.replace(
                    repartition_by_key_range(df, get_landing_key(name)),
                    get_landing_key(name),
                )
            else:
                table.replace(df)

        map_concurrently(self.spark, seed_table, names)
        return self
