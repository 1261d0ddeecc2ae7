"""Check that marts refreshed incrementally from fact table merges match a full rebuild."""

from unittest.mock import patch

import pytest

from forecourt import jobs
from forecourt.catalog import LANDING_TABLES
from forecourt.marts.mart import Mart
from forecourt.marts.sales import DAILY_MARTS
from forecourt.operators.copies import ROW_WEIGHT_COL
from forecourt.plans.build import build
from forecourt.plans.daily import run_daily_pipeline
from forecourt.sources.files import FolderSource
from tests.networks import random_dirty_network, write_network
from tests.support import assert_same_rows


@pytest.fixture
def sales(spark):
    def create_sales_df(start_id, end_id, seller, amount, num_partitions=1):
        return spark.range(start_id, end_id, numPartitions=num_partitions).selectExpr(
            "id AS venda_id",
            f"bigint({seller}) AS vendedor_id",
            f"CAST({amount} AS DECIMAL(10,2)) AS valor_venda",
            "TIMESTAMP_NTZ '2024-01-01' AS data_venda",
        )

    return create_sales_df


def test_daily_incremental_refresh_matches_full_rebuild(spark, warehouse, tmp_path):
    data_dir = write_network(tmp_path / "data", random_dirty_network(seed=11))
    landing = warehouse.seed(data_dir, LANDING_TABLES).read_all(LANDING_TABLES)
    build(landing, warehouse, incremental_marts=True)
    models = run_daily_pipeline(
        FolderSource(spark, data_dir), warehouse, incremental_marts=True
    ).models
    for mart in DAILY_MARTS:
        assert_same_rows(warehouse.read(mart.name), mart.compute(models))


@pytest.mark.parametrize("job", ["sales_by_month_refresh", "sales_by_seller_refresh"])
def test_full_aggregation_runs_only_before_first_merge(spark, data_root, job):
    incremental_flags = []
    original_totals = Mart.totals

    def spy_on_totals(mart, fact_df, *args):
        incremental_flags.append(ROW_WEIGHT_COL in fact_df.columns)
        return original_totals(mart, fact_df, *args)

    with patch.object(Mart, "totals", spy_on_totals):
        getattr(jobs, job)(spark, str(data_root / "sf0.001"))
    assert incremental_flags == [False, True]
