"""Compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

import pyarrow.parquet as pq
import pytest

from forecourt import jobs
from forecourt.catalog import LANDING_TABLES
from forecourt.definitions import expand_includes
from forecourt.operators.sketches import find_frequent_values
from tests.networks import (
    parse_timestamp,
    empty_network,
    make_sale,
    random_dirty_network,
    write_network,
)
from tests.support import run_sql, tuples


@pytest.fixture(scope="module", params=["typical", "tangled", "empty"])
def data_dir(request, data_root, tmp_path_factory):
    if request.param == "typical":
        return str(data_root / "sf0.1")
    network = (
        random_dirty_network(seed=8) if request.param == "tangled" else empty_network()
    )
    return write_network(tmp_path_factory.mktemp(request.param), network)


def index_by_key(rows):
    """Index rows by their first two columns."""
    return {row[:2]: row[2:] for row in tuples(rows)}


def compute_exact_results(sql, data_dir):
    return index_by_key(run_sql(expand_includes(sql), data_dir))


def about(count):
    return pytest.approx(count, rel=0.05, abs=2) if count else 0


def test_landing_profile(spark, data_dir):
    expected = {}
    for name in LANDING_TABLES:
        columns = pq.read_table(f"{data_dir}/{name}.parquet").to_pydict()
        for position, (column, values) in enumerate(columns.items(), start=1):
            distinct_count = about(len(set(values) - {None}))
            expected[name, column] = (
                position,
                len(values),
                values.count(None),
                distinct_count,
            )
    assert index_by_key(jobs.landing_profile(spark, data_dir)) == expected


def test_buyers_by_state(spark, data_dir):
    counts = compute_exact_results(
        """SELECT estado_id, year(data_venda), count(*), count(DISTINCT id_clientes)
           FROM vendas JOIN ${dealership_states} USING (id_concessionarias)
           WHERE id_clientes IS NOT NULL AND data_venda IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    expected = {
        key: (row_count, about(buyer_count))
        for key, (row_count, buyer_count) in counts.items()
    }
    assert index_by_key(jobs.approx_buyers_by_state(spark, data_dir)) == expected


def test_rolling_buyers(spark, data_dir):
    counts = compute_exact_results(
        """SELECT id_concessionarias, date_trunc('month', data_venda)::TIMESTAMP AS month, count(*),
                  count(DISTINCT id_clientes),
                  list_unique(flatten(list(list(id_clientes)) OVER (
                      PARTITION BY id_concessionarias ORDER BY month
                      RANGE INTERVAL 11 MONTH PRECEDING)))
           FROM vendas
           WHERE id_concessionarias IS NOT NULL AND id_clientes IS NOT NULL AND month IS NOT NULL
           GROUP BY id_concessionarias, month""",
        data_dir,
    )
    expected = {
        key: (row_count, *map(about, buyer_counts))
        for key, (row_count, *buyer_counts) in counts.items()
    }
    assert index_by_key(jobs.approx_rolling_buyers(spark, data_dir)) == expected


def test_incremental_rolling_buyers_requires_only_recent_sales(
    spark, warehouse, tmp_path
):
    def run_job(name, sales, **options):
        data_dir = write_network(tmp_path / name, {"vendas": sales})
        return index_by_key(
            jobs.approx_rolling_buyers(spark, data_dir, warehouse.root, **options)
        )

    february_sales = [
        make_sale(3, customer=2, sold="2024-02-01"),
        make_sale(4, customer=3, sold="2024-02-20"),
    ]
    run_job(
        "before",
        [make_sale(1, customer=1), make_sale(2, customer=2), february_sales[0]],
    )
    assert run_job("after", february_sales, since=parse_timestamp("2024-02-15")) == {
        (1, parse_timestamp("2024-01-01")): (2, 2, 2),
        (1, parse_timestamp("2024-02-01")): (2, 2, 3),
    }


def test_price_quantiles(spark, data_dir):
    amounts_by_group = compute_exact_results(
        """SELECT tipo, year(data_venda), list(valor_venda ORDER BY valor_venda)
           FROM ${stage_sales} JOIN (SELECT DISTINCT id_veiculos, tipo FROM veiculos)
               USING (id_veiculos)
           WHERE valor_venda IS NOT NULL AND data_venda IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    quantiles_by_group = index_by_key(jobs.approx_price_quantiles(spark, data_dir))
    assert quantiles_by_group.keys() == amounts_by_group.keys()
    for key, (row_count, *estimates) in quantiles_by_group.items():
        (amounts,) = amounts_by_group[key]
        assert row_count == len(amounts) and estimates == sorted(estimates)
        tolerance = 0.005 * row_count + 1
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * row_count <= max_rank + tolerance
            )


def test_frequent_keys(spark, data_dir):
    counts = compute_exact_results(
        """SELECT name, value, count(*), sum(count(*)) OVER (PARTITION BY name)::BIGINT
           FROM (UNPIVOT vendas ON id_veiculos, id_concessionarias, id_vendedores, id_clientes)
           GROUP BY name, value""",
        data_dir,
    )
    estimates = index_by_key(jobs.approx_frequent_keys(spark, data_dir))
    assert {
        key
        for key, (exact_count, exact_total) in counts.items()
        if exact_count >= 0.01 * exact_total
    } <= estimates.keys()
    for key, (estimate, total) in estimates.items():
        exact_count, exact_total = counts[key]
        assert (
            total == exact_total
            and exact_count >= 0.005 * exact_total
            and abs(estimate - exact_count) <= 0.005 * exact_total
        )


def test_finds_frequent_value_at_exact_threshold_among_rare_values(spark):
    value_expr = (
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 201 = 0 THEN -2 ELSE id END AS value"
    )
    frequent_df = find_frequent_values(
        spark.range(1_000_000).selectExpr(value_expr), ["value"], share=0.01
    )
    assert tuples(frequent_df.select("key_value")) == [(-1,)]
