"""Repeat purchase propensity model.

The model is trained on features as of one period before the cutoff, for which labels are already
known. It then scores customers using their features as of the cutoff.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    expr,
    floor,
    isnotnull,
    lit,
    log1p,
    make_ym_interval,
    when,
)

from forecourt.functions import wall_clock
from forecourt.learning import DEFAULT_CUTOFF
from forecourt.runtime.scratch import checkpoint_with_metrics
from forecourt.sources.files import read_table


def _build_customer_features(
    sales_df: DataFrame, as_of: Column, period: Column
) -> DataFrame:
    """Build customer features from sales before `as_of`, and label repurchases within `period`."""
    sale_date = col("data_venda")
    prior_sale_date = when(sale_date < as_of, sale_date)
    raw_features = (
        count(prior_sale_date),
        count_if(prior_sale_date >= as_of - period),
        datediff(as_of, F.max(prior_sale_date)),
        datediff(as_of, F.min(prior_sale_date)),
    )
    # Bin the features so customers with the same values collapse into one weighted training row.
    features = array(*(floor(log1p(feature) * 10) / 10 for feature in raw_features))
    return (
        sales_df.filter(isnotnull("id_clientes") & (sale_date < as_of + period))
        .groupBy(expr("id_clientes AS cliente_id"))
        .agg(
            count(prior_sale_date).alias("prior_purchases"),
            bool_or(sale_date >= as_of).alias("bought_again"),
            features.alias("features"),
        )
        .filter("prior_purchases > 0")
    )


def score_repeat_buyers(
    sales_df: DataFrame, cutoff: datetime, months: int = 6
) -> DataFrame:
    """Predict each existing customer's probability of buying within `months` of the cutoff."""
    as_of = wall_clock(cutoff)
    period = make_ym_interval(months=lit(months))
    train_df, metrics = checkpoint_with_metrics(
        _build_customer_features(sales_df, as_of - period, period)
        .groupBy("features", expr("double(bought_again) AS label"))
        .agg(expr("double(count(*)) AS weight")),
        labels=expr("max(label) > min(label)"),
        rate=expr(
            "(coalesce(sum(label * weight), 0) + 1) / (coalesce(sum(weight), 0) + 2)"
        ),
    )
    customers_df = _build_customer_features(sales_df, as_of, period)
    if not metrics["labels"]:
        return customers_df.drop("features").withColumn("score", lit(metrics["rate"]))

    model = LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-4).fit(
        train_df.withColumn("features", array_to_vector("features"))
    )
    terms = [
        col("features")[i] * float(coef) for i, coef in enumerate(model.coefficients)
    ]
    log_odds = sum(terms, lit(model.intercept))
    return customers_df.withColumn("score", 1 / (1 + exp(-log_odds))).drop("features")


def repeat_buyer_model(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return each customer's six-month repeat purchase probability and the actual outcome."""
    return score_repeat_buyers(read_table(spark, data_dir, "vendas"), cutoff)
