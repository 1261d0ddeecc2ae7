"""Monthly unit sales forecasts per dealership.

A single dealership has too few sales to estimate seasonality. Trend and seasonality are therefore
fitted on the whole network, and the forecast is allocated by each dealership's recent sales share.
"""

from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, expr, lit, posexplode

from forecourt.functions import month_number, month_start, wall_clock
from forecourt.learning import DEFAULT_CUTOFF
from forecourt.runtime.scratch import checkpoint
from forecourt.sources.files import read_table

# Half-life, in months, of the exponential decay used to weight a dealership's sales share.
_HALF_LIFE = 12

# Strength of the prior that shrinks each calendar month's seasonal factor toward 1.
_SEASON_PRIOR = 0.1


def forecast_network_sales(units: np.ndarray, horizon: int) -> np.ndarray:
    """Forecast a monthly series using a linear trend with multiplicative seasonality."""
    history_steps = np.arange(len(units))
    forecast_steps = np.arange(len(units), len(units) + horizon)
    seasonality = np.ones(12)
    prior = _SEASON_PRIOR * max(units.mean(), 1.0)
    for _ in range(20):
        trend = np.polynomial.Polynomial.fit(
            history_steps, units / seasonality[history_steps % 12], 1
        )
        expected = np.bincount(
            history_steps % 12, trend(history_steps).clip(min=0), minlength=12
        )
        seasonality = (np.bincount(history_steps % 12, units, minlength=12) + prior) / (
            expected + prior
        )
    return trend(forecast_steps).clip(min=0) * seasonality[forecast_steps % 12]


def forecast_units(
    sales_df: DataFrame, cutoff: datetime, history_months: int = 30, horizon: int = 6
) -> DataFrame:
    """Forecast `horizon` months starting at the cutoff month, using the prior `history_months`."""
    first_month = month_start(wall_clock(cutoff))
    monthly_units_df = checkpoint(
        sales_df.dropna(subset=["id_concessionarias", "id_vendas", "data_venda"])
        .withColumn("step", month_number("data_venda") - month_number(first_month))
        .filter(col("step").between(-history_months, horizon - 1))
        .groupBy(expr("id_concessionarias AS concessionaria_id"), "step")
        .agg(expr("count(DISTINCT id_vendas) AS units"))
    )
    train_df = monthly_units_df.filter("step < 0")
    monthly_totals = dict(train_df.groupBy("step").sum("units").collect())
    steps = np.arange(-history_months, 0)
    network_units = np.array(
        [monthly_totals.get(step, 0) for step in steps], dtype=float
    )
    weighted_network_units = network_units @ 2.0 ** (steps / _HALF_LIFE)
    forecast_per_weighted_unit = forecast_network_sales(network_units, horizon) / (
        weighted_network_units or 1.0
    )

    dealerships_df = train_df.groupBy("concessionaria_id").agg(
        expr(f"sum(units) / {history_months} AS baseline_units"),
        expr(f"sum(units * pow(2, step / {_HALF_LIFE})) AS weighted_units"),
    )
    rates = posexplode(lit(forecast_per_weighted_unit.tolist())).alias("step", "rate")
    return (
        dealerships_df.select("*", rates)
        .join(
            monthly_units_df.filter("step >= 0"), ["concessionaria_id", "step"], "left"
        )
        .select(
            "concessionaria_id",
            month_start(add_months(first_month, "step")).alias("mes_venda"),
            expr("coalesce(units, 0) AS actual_units"),
            "baseline_units",
            expr("weighted_units * rate AS forecast_units"),
        )
    )


def monthly_sales_forecast(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast six months of units per dealership, with the historical mean and actuals."""
    return forecast_units(read_table(spark, data_dir, "vendas"), cutoff)
