"""Customer history (SCD Type 2), preserving the values that a dimension rebuild overwrites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from forecourt.functions import change_time
from forecourt.ingestion.marks import Marks
from forecourt.models.dimensions import build_star_rows
from forecourt.operators.as_of import as_of_join
from forecourt.operators.joins import lookup_join
from forecourt.operators.latest import latest_per_key
from forecourt.operators.running import (
    partition_into_slices,
    has_large_group,
    highest,
    min_aggregate,
    add_running_aggregates,
    total,
)
from forecourt.sources.files import FolderSource, read_table, read_tables
from forecourt.sources.warehouse import Warehouse

KEY = "id_clientes"
RAW_ATTRIBUTES = ("cliente", "endereco", "id_concessionarias")
CLEAN_ATTRIBUTES = ("nome_cliente", "endereco", "concessionaria_id")


def find_overwritten_attributes(landed: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the cleaned old and new values of customer attributes that `incoming` would change."""

    def select_attributes(df: DataFrame, prefix: str) -> DataFrame:
        cast_exprs = (
            f"CAST({name} AS STRING) AS {prefix}_{name}" for name in CLEAN_ATTRIBUTES
        )
        return build_star_rows("clientes", df).selectExpr("cliente_id", *cast_exprs)

    stack_args = ", ".join(
        f"'{name}', old_{name}, new_{name}" for name in CLEAN_ATTRIBUTES
    )
    unpivot_sql = f"stack({len(CLEAN_ATTRIBUTES)}, {stack_args}) AS (attribute, old_value, new_value)"
    return (
        lookup_join(
            select_attributes(landed, "old"),
            select_attributes(incoming, "new"),
            "cliente_id",
        )
        .selectExpr("cliente_id", unpivot_sql)
        .filter("old_value IS DISTINCT FROM new_value")
        .distinct()
    )


def build_customer_versions(landed: DataFrame, changes: DataFrame) -> DataFrame:
    """Convert customer row images into numbered versions with `valid_from` and `valid_to`.

    Row images are ordered by change timestamp, not by arrival. For equal timestamps, the highest
    `change_id` is kept. An image with unchanged attributes does not create a new version.
    """
    records = (
        landed.unionByName(changes, allowMissingColumns=True)
        .select(KEY, change_time().alias("valid_from"), "change_id", *RAW_ATTRIBUTES)
        .dropna(subset=[KEY, "valid_from"])
    )
    group_cols, order_cols = [KEY], ["valid_from"]
    has_long_histories = has_large_group(records, KEY)

    def prepare_window_input(df: DataFrame) -> DataFrame:
        df = df.select(KEY, "valid_from", "image")
        return (
            partition_into_slices(df, group_cols, order_cols)
            if has_long_histories
            else df
        )

    # Unless a long history must be split across partitions, all steps below reuse this shuffle.
    partitioned = records if has_long_histories else records.repartition(KEY)
    row_images = latest_per_key(partitioned, [KEY, "valid_from"], ["change_id"])
    row_images = prepare_window_input(
        row_images.withColumn("image", struct(*RAW_ATTRIBUTES))
    )
    row_images = add_running_aggregates(
        row_images,
        group_cols,
        order_cols,
        {"previous": highest(struct("valid_from", "image"))},
    )
    versions = prepare_window_input(
        row_images.filter("previous.image IS DISTINCT FROM image")
    )
    versions = add_running_aggregates(
        versions, group_cols, order_cols, {"earlier": total(lit(1))}
    )
    versions = add_running_aggregates(
        versions,
        group_cols,
        order_cols,
        {"valid_to": min_aggregate("valid_from")},
        backwards=True,
    )
    return versions.selectExpr(
        KEY,
        "int(coalesce(earlier, 0) + 1) AS version",
        "image.*",
        "valid_from",
        "valid_to",
    )


def customer_dimension_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customer attributes that the next load and rebuild will overwrite."""
    landed = read_table(spark, data_dir, "clientes")
    watermarks = Marks.of(landed, KEY)
    source = FolderSource(spark, data_dir)
    return find_overwritten_attributes(
        landed,
        source.extract("clientes", watermarks.selects(KEY), watermarks.known_up_to),
    )


def customer_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild `history_clientes`, all versions of each customer, from landed rows and changes."""
    landed, changes = read_tables(
        spark, data_dir, ["clientes", "feed_clientes"]
    ).values()
    table = Warehouse(spark, warehouse_dir).table("history_clientes")
    return table.replace(build_customer_versions(landed, changes))


def sales_with_customer_as_of(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the customer history and join each sale to the version valid at the time of sale.

    The dimension holds only the current name, address and home dealership. A sale that has no date,
    or predates all known versions of its customer, gets null customer attributes.
    """
    sales = read_table(spark, data_dir, "vendas").select("id_vendas", KEY, "data_venda")
    versions = customer_history(spark, data_dir, warehouse_dir).drop("valid_to")
    return as_of_join(sales, versions, KEY, "data_venda", "valid_from")
