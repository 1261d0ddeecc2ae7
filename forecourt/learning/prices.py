"""Sale price prediction.

The log ratio of sale amount to list price is modelled as a time trend plus additive effects for
vehicle type, calendar month, dealership, vehicle and customer. Effects are stored as DataFrames,
so they scale to high-cardinality factors such as customer.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from math import log

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    month,
    percentile_approx,
)

from forecourt.functions import comparable_text, to_money, wall_clock
from forecourt.learning import DEFAULT_CUTOFF
from forecourt.operators.joins import lookup_join
from forecourt.runtime.scratch import checkpoint, checkpoint_with_metrics
from forecourt.runtime.sizing import fits_broadcast
from forecourt.sources.files import read_tables

FACTORS = ("tipo", "calendar_month", "id_concessionarias", "id_veiculos", "id_clientes")

# Pseudo-count of zero-effect sales, which shrinks the effects of rare values toward zero.
_PRIOR_SALES = 5

# Sale-to-list price ratios this many times above or below the median are treated as entry errors.
_OUTLIER_FACTOR = 3

# Clamp the trend to this many years around the cutoff to limit the leverage of mistyped dates.
_TREND_YEARS = 3


def build_price_features(
    sales_df: DataFrame, vehicles_df: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return sales with a date, positive amount and positive list price, adding model features."""
    catalog_df = vehicles_df.groupBy("id_veiculos").agg(
        F.max(to_money("valor")).alias("valor_sugerido"),
        F.max(comparable_text("tipo")).alias("tipo"),
    )
    years = datediff("data_venda", wall_clock(cutoff)) / 365.25
    features_df = sales_df.withColumns(
        {
            "valor_venda": to_money("valor_pago"),
            "calendar_month": month("data_venda"),
            "years": least(greatest(years, lit(-_TREND_YEARS)), lit(_TREND_YEARS)),
        }
    )
    return lookup_join(
        features_df.filter("data_venda IS NOT NULL AND valor_venda > 0"),
        catalog_df.filter("valor_sugerido > 0"),
        "id_veiculos",
    )


def _add_effect(
    df: DataFrame, effect_df: DataFrame, factor: str, base_df: DataFrame
) -> DataFrame:
    joined_df = lookup_join(df, effect_df, factor, "left", keys_like=base_df)
    return joined_df.withColumn("fitted", expr("fitted + coalesce(effect, 0)")).drop(
        "effect"
    )


@dataclass(frozen=True)
class PriceModel:
    """A fitted linear trend and a DataFrame of per-value effects for each factor."""

    intercept: float
    slope: float
    effects: Mapping[str, DataFrame]

    @classmethod
    def fit(cls, features_df: DataFrame) -> "PriceModel":
        """Fit the trend to `build_price_features` output, then each factor in turn to residuals."""
        train_df, medians = checkpoint_with_metrics(
            features_df.selectExpr(
                *FACTORS, "years", "ln(valor_venda) - ln(valor_sugerido) AS target"
            ),
            target=percentile_approx("target", 0.5, 100),
        )
        train_df = train_df.filter(
            F.abs(col("target") - (medians["target"] or 0.0)) < log(_OUTLIER_FACTOR)
        )
        intercept, slope = train_df.agg(
            expr("coalesce(regr_intercept(target, years), avg(target), 0)"),
            expr("coalesce(regr_slope(target, years), 0)"),
        ).first()

        effects = {}
        fitted_df = train_df.withColumn("fitted", col("years") * slope + intercept)
        for factor in FACTORS:
            effects[factor] = checkpoint(
                fitted_df.filter(isnotnull(factor))
                .groupBy(factor)
                .agg(
                    expr(
                        f"sum(target - fitted) / (count(*) + {_PRIOR_SALES}) AS effect"
                    )
                )
            )
            if factor != FACTORS[-1]:
                fitted_df = _add_effect(fitted_df, effects[factor], factor, train_df)
                # Checkpoint after a shuffle join to avoid recomputing it for each later factor.
                fitted_df = (
                    fitted_df
                    if fits_broadcast(effects[factor])
                    else checkpoint(fitted_df)
                )
        return cls(intercept, slope, effects)

    def predict(self, features_df: DataFrame) -> DataFrame:
        """Add `predicted_amount` to `build_price_features` output.

        Null and unseen factor values have zero effect.
        """
        fitted_df = features_df.withColumn(
            "fitted", col("years") * self.slope + self.intercept
        )
        for factor, effect_df in self.effects.items():
            fitted_df = _add_effect(fitted_df, effect_df, factor, features_df)
        return fitted_df.selectExpr(
            *features_df.columns, "valor_sugerido * exp(fitted) AS predicted_amount"
        )


def score_holdout_sales(
    sales_df: DataFrame, vehicles_df: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on sales before the cutoff, and predict amounts for sales at or after it."""
    features_df = build_price_features(sales_df, vehicles_df, cutoff)
    is_before_cutoff = col("data_venda") < wall_clock(cutoff)
    return (
        PriceModel.fit(features_df.filter(is_before_cutoff))
        .predict(features_df.filter(~is_before_cutoff))
        .select(
            "id_vendas",
            "data_venda",
            "valor_sugerido",
            "valor_venda",
            "predicted_amount",
        )
    )


def sale_price_model(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return actual and predicted sale amounts since the cutoff, to help spot unusual discounts."""
    return score_holdout_sales(
        *read_tables(spark, data_dir, ["vendas", "veiculos"]).values(), cutoff
    )
