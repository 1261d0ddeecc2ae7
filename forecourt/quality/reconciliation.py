"""Reconcile the fact table and the marts against the staged sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from forecourt.catalog import FACT, get_star_key
from forecourt.functions import money_sum, to_total
from forecourt.marts.labels import flatten
from forecourt.marts.sales import DAILY_MARTS
from forecourt.models.fact import Models
from forecourt.models.star import read_star_schema
from forecourt.operators.copies import ROW_WEIGHT_COL
from forecourt.runtime.frames import create_local_df, union_all

_RECONCILIATION_METRICS = {
    "staged_revenue": "amount",
    "dropped_rows": "if(times = 0, sales, 0)",
    "dropped_revenue": "if(times = 0, amount, 0)",
    "extra_rows": "greatest(times - 1, 0) * sales",
    "extra_revenue": "greatest(times - 1, 0) * amount",
    "model_revenue": "times * amount",
}


def reconcile(models: Models) -> DataFrame:
    """Report the rows and revenue dropped or overcounted by the fact table and each mart.

    `times` is how often a model counts a sale: its fact row weight multiplied by the join fan-out
    along the model's dimension chain. The fact table must have one weighted row per sale.
    """
    chains = {FACT: (), **{mart.name: mart.chain for mart in DAILY_MARTS}}
    join_keys_sql = ", ".join(
        f"'{model}', bigint({get_star_key(chain[0]) if chain else 'NULL'}), {not chain}"
        for model, chain in chains.items()
    )
    sales_df = (
        models[FACT]
        .selectExpr(
            f"stack({len(chains)}, {join_keys_sql}) AS (model, key, takes_all)", "*"
        )
        .groupBy("model", "key", "takes_all", ROW_WEIGHT_COL)
        .agg(F.expr("count(*) AS sales"), money_sum("valor_venda").alias("amount"))
    )
    fanout_df = union_all(
        flatten(models, chain).toDF("key", "ways").withColumn("model", lit(model))
        for model, chain in chains.items()
        if chain
    )
    totals_df = (
        sales_df.join(fanout_df, ["model", "key"], "left")
        .withColumn(
            "times", F.expr(f"{ROW_WEIGHT_COL} * coalesce(ways, int(takes_all))")
        )
        .groupBy("model")
        .agg(
            *(
                F.expr(f"sum({expr}) AS {name}")
                for name, expr in _RECONCILIATION_METRICS.items()
            )
        )
    )
    model_names_df = create_local_df(
        totals_df.sparkSession, zip(chains), "model string"
    )
    revenue_cols = {
        name: to_total(name)
        for name in _RECONCILIATION_METRICS
        if name.endswith("revenue")
    }
    return (
        model_names_df.join(totals_df, "model", "left")
        .fillna(0)
        .withColumns(revenue_cols)
    )


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the revenue of the fact table and each mart against the staged revenue."""
    return reconcile(read_star_schema(spark, data_dir))
