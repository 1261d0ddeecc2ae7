"""Restatements of previously reported metrics caused by corrections."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, struct

from forecourt.functions import change_time, month_start, to_money, to_total
from forecourt.operators.keys import KeySet
from forecourt.operators.latest import latest_per_key
from forecourt.sources.files import read_tables

KEY = "id_vendas"


def _select_sale_measures(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        KEY,
        *extra_columns,
        change_time().alias("changed_at"),
        month_start("data_venda").alias("mes_venda"),
        coalesce(to_money("valor_pago"), lit(0)).alias("revenue"),
    )


def _build_initial_versions(landing_df: DataFrame) -> DataFrame:
    """Aggregate each sale's landing rows into an initial version, with totals by calendar month."""
    monthly_df = (
        _select_sale_measures(landing_df)
        .groupBy(KEY, "mes_venda")
        .agg(
            expr("max(changed_at) AS changed_at"),
            expr("count(*) AS sales"),
            expr("sum(revenue) AS revenue"),
        )
    )
    return monthly_df.groupBy(KEY).agg(
        expr("max(changed_at) AS changed_at"),
        expr("collect_list(struct(mes_venda, sales, revenue)) AS shares"),
    )


def compute_restatements(landing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Compute the monthly sales count and revenue deltas caused by each day's change files.

    No daily snapshots are built. Changes are deduplicated to one version per sale and day. A
    version newer than all preceding ones adds its measures and subtracts those it supersedes.
    """
    order_columns = ["changed_at", "change_id"]
    daily_df = latest_per_key(
        _select_sale_measures(changes_df, "file_date", "change_id"),
        [KEY, "file_date"],
        order_columns,
    )
    daily_df = daily_df.selectExpr(
        KEY,
        "file_date",
        *order_columns,
        "array(struct(mes_venda, 1L AS sales, revenue)) AS shares",
    )
    affected_df = KeySet(changes_df.select(KEY)).rows_in(landing_df)
    versions_df = daily_df.unionByName(
        _build_initial_versions(affected_df), allowMissingColumns=True
    )

    sale_window = Window.partitionBy(KEY).orderBy("file_date")
    preceding_window = sale_window.rowsBetween(Window.unboundedPreceding, -1)
    effective_changes_df = (
        versions_df.withColumn("rank", struct(*order_columns))
        .withColumn("old", F.max(struct("rank", "shares")).over(preceding_window))
        .filter("file_date IS NOT NULL AND (old IS NULL OR rank > old.rank)")
    )
    return (
        effective_changes_df.selectExpr(
            "file_date", "stack(2, 1, shares, -1, old.shares) AS (sign, shares)"
        )
        .selectExpr("file_date", "sign", "inline(shares)")
        .groupBy("file_date", "mes_venda")
        .agg(
            expr("sum(sign * sales) AS sales_delta"),
            to_total("sum(sign * revenue)").alias("revenue_delta"),
        )
        .filter("sales_delta <> 0 OR revenue_delta <> 0")
    )


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each day's change files restated the sales count and revenue of each month."""
    return compute_restatements(
        *read_tables(spark, data_dir, ["vendas", "feed_vendas"]).values()
    )
