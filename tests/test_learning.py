"""Check that models beat baselines on holdout sales, avoid data leakage and handle dirty data."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from forecourt import jobs
from forecourt.definitions import expand_includes
from forecourt.functions import wall_clock
from forecourt.learning import DEFAULT_CUTOFF
from forecourt.learning.forecast import forecast_units, forecast_network_sales
from forecourt.learning.prices import score_holdout_sales
from forecourt.learning.recommendations import EXPLORATION_WEIGHT
from forecourt.learning.repeat_buyers import score_repeat_buyers
from forecourt.sources.files import read_table
from tests.networks import (
    clean_network,
    empty_network,
    random_dirty_network,
    write_network,
)
from tests.support import assert_same_rows, run_sql, tuples

PURCHASES_SQL = """
    SELECT id_clientes, id_veiculos, type, min(data_venda) < '2024-07-01'
    FROM vendas
    JOIN (SELECT id_veiculos, max(${comparable_text tipo}) AS type FROM veiculos GROUP BY ALL)
        USING (id_veiculos)
    WHERE id_clientes IS NOT NULL AND data_venda IS NOT NULL GROUP BY ALL"""


@pytest.fixture(scope="module")
def typical(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module", params=["typical", "tangled", "one customer", "empty"])
def any_network(request, data_root, tmp_path_factory):
    if request.param == "typical":
        return str(data_root / "sf0.001")
    networks = {
        "tangled": random_dirty_network(9),
        "one customer": clean_network(),
        "empty": empty_network(),
    }
    return write_network(tmp_path_factory.mktemp("network"), networks[request.param])


def test_price_model_beats_list_price_baseline(spark, typical):
    scored = jobs.sale_price_model(spark, typical).toPandas()
    sale_price = scored.valor_venda.astype(float)
    list_price = scored.valor_sugerido.astype(float)
    assert (scored.predicted_amount - sale_price).abs().median() < 0.3 * (
        list_price - sale_price
    ).abs().median()


def test_forecast_beats_mean_baseline(spark, typical):
    months = jobs.monthly_sales_forecast(spark, typical).toPandas()
    forecast = months.forecast_units
    baseline = months.baseline_units
    errors = [
        ((predicted - months.actual_units) ** 2).sum()
        for predicted in (forecast, baseline)
    ]
    assert errors[0] < 0.7 * errors[1]


def test_forecast_captures_trend_and_seasonality():
    months = np.arange(36)
    series = (100 + 5 * months) * np.where(months % 12 == 11, 1.5, 1.0)
    assert forecast_network_sales(series[:30], 6) == pytest.approx(
        series[30:], rel=0.03
    )


def test_repeat_buyer_model_exceeds_auc_threshold(spark, typical):
    customers = jobs.repeat_buyer_model(spark, typical).toPandas()
    positive_scores, negative_scores = (
        customers.score[customers.bought_again == x] for x in (True, False)
    )
    margins = positive_scores.to_numpy()[:, None] - negative_scores.to_numpy()
    assert (np.sign(margins).mean() + 1) / 2 > 0.67


def read_purchases(data_dir):
    return tuples(run_sql(expand_includes(PURCHASES_SQL), data_dir))


def test_recommendations_match_brute_force_scoring(spark, any_network):
    train_purchases = [
        purchase[:3] for purchase in read_purchases(any_network) if purchase[3]
    ]
    vehicle_counts = Counter(purchase[1:] for purchase in train_purchases)
    type_counts = Counter(vehicle_type for _, _, vehicle_type in train_purchases)
    vehicles_by_customer = defaultdict(dict)
    for customer, vehicle, vehicle_type in train_purchases:
        vehicles_by_customer[customer][vehicle] = vehicle_type

    expected = []
    for customer, purchased in vehicles_by_customer.items():
        customer_type_counts = Counter(purchased.values())
        scores = [
            count
            * (
                customer_type_counts[vehicle_type] / type_counts[vehicle_type]
                + EXPLORATION_WEIGHT / len(train_purchases)
            )
            for (vehicle, vehicle_type), count in vehicle_counts.items()
            if vehicle not in purchased
        ]
        top_scores = enumerate(sorted(scores, reverse=True)[:5], start=1)
        expected += [
            (customer, rank, score / (len(purchased) + EXPLORATION_WEIGHT))
            for rank, score in top_scores
        ]

    recommendations = tuples(jobs.next_vehicle_recommendations(spark, any_network))
    assert_same_rows(
        [(customer, rank, score) for customer, rank, _, score in recommendations],
        expected,
    )
    pairs = {(customer, vehicle) for customer, _, vehicle, _ in recommendations}
    assert len(pairs) == len(recommendations) and pairs.isdisjoint(
        purchase[:2] for purchase in train_purchases
    )


def test_recommendations_exceed_holdout_recall_threshold(spark, typical):
    recommendations_df = jobs.next_vehicle_recommendations(spark, typical).select(
        "cliente_id", "veiculo_id"
    )
    recommended_pairs = set(tuples(recommendations_df))
    customers = {customer for customer, _ in recommended_pairs}
    holdout_pairs = [
        row[:2] for row in read_purchases(typical) if not row[3] and row[0] in customers
    ]
    assert len(recommended_pairs.intersection(holdout_pairs)) > 0.15 * len(
        holdout_pairs
    )


def test_post_cutoff_data_does_not_leak_into_models(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    sales_df, vehicles_df = (
        read_table(spark, data_dir, name) for name in ("vendas", "veiculos")
    )
    is_holdout = col("data_venda") >= wall_clock(DEFAULT_CUTOFF)
    perturbed_df = sales_df.withColumn(
        "valor_pago", col("valor_pago") * when(is_holdout, 2).otherwise(1)
    )
    train_df = sales_df.where(~is_holdout)

    def predict_prices(df):
        return score_holdout_sales(df, vehicles_df, DEFAULT_CUTOFF).drop("valor_venda")

    def predict_units(df):
        return forecast_units(df, DEFAULT_CUTOFF).drop("actual_units")

    def predict_repeat_buyers(df):
        return score_repeat_buyers(df, DEFAULT_CUTOFF).drop("bought_again")

    assert_same_rows(predict_prices(perturbed_df), predict_prices(sales_df))
    assert_same_rows(predict_units(train_df), predict_units(sales_df))
    assert_same_rows(predict_repeat_buyers(train_df), predict_repeat_buyers(sales_df))
