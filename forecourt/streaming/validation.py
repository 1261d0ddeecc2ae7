"""Streaming validation of incoming changes against master data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull

from forecourt.catalog import SALE_DIMENSIONS
from forecourt.models.dimensions import build_star_rows
from forecourt.operators.joins import lookup_join
from forecourt.operators.keys import KeySet
from forecourt.operators.merge import upsert, upsert_latest
from forecourt.quality.quarantine import collect_master_keys, add_rejection_reasons
from forecourt.runtime.scratch import checkpoint
from forecourt.runtime.threads import map_concurrently, run_concurrently
from forecourt.sources.files import FolderSource, read_table
from forecourt.sources.table import Table, repartition_by_key_range
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming.feeds import catch_up, change_order, read_feed


def _to_fact_rows(changes_df: DataFrame) -> DataFrame:
    return build_star_rows("vendas", changes_df, "change_id")


def apply_validated(
    fact: Table,
    quarantine: Table,
    changes_df: DataFrame,
    master_keys: Mapping[str, KeySet],
) -> None:
    """Upsert changes whose four foreign keys are valid; deduplicate and quarantine the rest."""
    checked_df = checkpoint(add_rejection_reasons(changes_df, master_keys))
    valid_df = checked_df.filter("reasons IS NULL")
    invalid_df = checked_df.filter("reasons IS NOT NULL")
    run_concurrently(
        fact.spark,
        lambda: upsert_latest(
            fact, _to_fact_rows(valid_df), ["venda_id"], change_order()
        ),
        lambda: upsert(
            quarantine,
            repartition_by_key_range(invalid_df.distinct(), "change_id"),
            ["change_id"],
        ),
    )


def stream_validated_fact(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a fact table of each sale's latest valid change; return it with rejection counts."""
    warehouse = Warehouse(spark, warehouse_dir)
    fact = warehouse.table("validated_fact")
    quarantine = warehouse.table("quarantine_changes")
    feed_df = read_feed(spark, data_dir, "feed_vendas", files_per_batch)
    master_dfs = map_concurrently(
        spark, FolderSource(spark, data_dir).read, SALE_DIMENSIONS.values()
    )
    master_keys = collect_master_keys(spark, master_dfs)
    fact.create_if_missing(_to_fact_rows(feed_df).schema)
    quarantine.create_if_missing(
        feed_df.selectExpr("*", "string(NULL) AS reasons").schema
    )
    catch_up(
        feed_df,
        warehouse.checkpoint("validated_fact"),
        lambda batch_df, _: apply_validated(fact, quarantine, batch_df, master_keys),
    )
    rejection_counts_df = (
        quarantine.read().groupBy(expr("id_vendas AS venda_id")).count()
    )
    return (
        lookup_join(fact.read(), rejection_counts_df, "venda_id", "left")
        .withColumn("rejected_changes", expr("coalesce(count, 0)"))
        .drop("change_id", "count")
    )


def _upsert_first_arrivals(table: Table, arrivals_df: DataFrame, *keys: str) -> None:
    arrival_priority = expr("-unix_date(file_date) AS earliness")
    upsert_latest(
        table, arrivals_df.select(*keys, "file_date"), keys, [arrival_priority]
    )


def find_early_arriving_sales(
    sales_df: DataFrame, customers_df: DataFrame
) -> DataFrame:
    """Join first arrivals and return sales whose customer arrived on a later day or is missing."""
    arrivals_df = lookup_join(
        sales_df.withColumnRenamed("file_date", "sale_file_date"),
        customers_df.withColumnRenamed("file_date", "customer_file_date"),
        "id_clientes",
        "left",
    )
    return arrivals_df.selectExpr(
        "id_vendas",
        "id_clientes",
        "sale_file_date",
        "customer_file_date",
        "datediff(customer_file_date, sale_file_date) AS days_waited",
    ).filter("days_waited IS NULL OR days_waited > 0")


def stream_sales_before_customer(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Find sales that arrive before their new customer's record, and report the delay in days.

    A stream-stream outer join would eventually evict unmatched sales from its state. Storing the
    first arrival date of each sale and customer instead allows a match after any delay.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    sales = warehouse.table("arrivals_vendas")
    customers = warehouse.table("arrivals_clientes")
    existing_customer_keys = KeySet(
        read_table(spark, data_dir, "clientes").select("id_clientes")
    )
    sales_feed_df = read_feed(spark, data_dir, "feed_vendas", files_per_batch)
    sales_feed_df = sales_feed_df.select(
        "id_vendas", "id_clientes", "file_date"
    ).dropna()
    customer_feed_df = read_feed(spark, data_dir, "feed_clientes", files_per_batch)
    customer_feed_df = customer_feed_df.select("id_clientes", "file_date")
    sales.create_if_missing(sales_feed_df.schema)
    customers.create_if_missing(customer_feed_df.schema)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        unmatched_df = checkpoint(existing_customer_keys.rows_not_in(batch_df))
        is_sale = isnotnull("id_vendas")
        run_concurrently(
            spark,
            lambda: _upsert_first_arrivals(
                sales, unmatched_df.filter(is_sale), "id_vendas", "id_clientes"
            ),
            lambda: _upsert_first_arrivals(
                customers, unmatched_df.filter(~is_sale), "id_clientes"
            ),
        )

    combined_feed_df = sales_feed_df.unionByName(
        customer_feed_df, allowMissingColumns=True
    )
    catch_up(
        combined_feed_df, warehouse.checkpoint("sales_before_customer"), process_batch
    )
    return find_early_arriving_sales(sales.read(), customers.read())
