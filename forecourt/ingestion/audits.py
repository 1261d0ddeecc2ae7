"""Data profiling and source reconciliation for the landing tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from forecourt.catalog import EXPORTED_TABLES, LANDING_TABLES, get_landing_key
from forecourt.ingestion.load import open_and_load_warehouse
from forecourt.operators.compare import find_mismatched_keys
from forecourt.operators.sketches import build_column_sketches
from forecourt.runtime.frames import create_local_df, union_all
from forecourt.runtime.threads import map_concurrently
from forecourt.sources.files import FolderSource, read_tables


def compare_with_source(
    landing_df: DataFrame, source_df: DataFrame, key: str
) -> DataFrame:
    """Return the keys that differ between a landing table and its source, classified by `kind`."""
    is_stale = expr("count(*) > 1 AS stale")
    return find_mismatched_keys(
        landing_df.select(*source_df.columns), source_df, key, is_stale
    ).selectExpr(
        f"{key} AS key_value",
        "left_rows AS landed_rows",
        """CASE WHEN left_rows = 0 THEN 'never_loaded'
                WHEN right_rows = 0 THEN 'deleted_at_source'
                WHEN stale THEN 'stale'
                ELSE 'repeated' END AS kind""",
    )


def missed_changes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load sales, customers and sellers, then list every key that still differs from the source."""
    warehouse = open_and_load_warehouse(
        spark, data_dir, warehouse_dir, *EXPORTED_TABLES
    )
    source = FolderSource(spark, data_dir)

    def find_mismatches(name: str) -> DataFrame:
        mismatches_df = compare_with_source(
            warehouse.read(name), source.read(name), get_landing_key(name)
        )
        return mismatches_df.select(lit(name).alias("table_name"), "*")

    return union_all(map_concurrently(spark, find_mismatches, EXPORTED_TABLES).values())


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Compute row, null and approximate distinct counts for every column in a single scan."""
    sketches_df = union_all(
        build_column_sketches(df).withColumn("table_name", lit(name))
        for name, df in tables.items()
    )
    stats_df = sketches_df.groupBy("table_name", "place").agg(
        expr("sum(rows) AS rows"),
        expr("sum(rows - filled) AS nulls"),
        expr("hll_union_agg(sketch) AS sketch"),
    )
    columns_df = create_local_df(
        sketches_df.sparkSession,
        [
            (name, *column)
            for name, df in tables.items()
            for column in enumerate(df.columns)
        ],
        "table_name string, place int, column_name string",
    )
    return columns_df.join(stats_df, ["table_name", "place"], "left").selectExpr(
        "table_name",
        "column_name",
        "place + 1 AS ordinal_position",
        "coalesce(rows, 0) AS row_count",
        "coalesce(nulls, 0) AS null_count",
        "coalesce(hll_sketch_estimate(sketch), 0) AS distinct_estimate",
    )


def landing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the landing tables: position, nulls and estimated distinct values."""
    return profile_columns(read_tables(spark, data_dir, LANDING_TABLES))
