"""Check physical plans for column pruning, predicate pushdown and shuffles."""

import re

import pytest

from forecourt import jobs
from forecourt.marts.sales import DAILY_MARTS
from forecourt.models.star import read_star_schema
from forecourt.operators.keys import KeySet
from forecourt.operators.merge import exclude_keys
from forecourt.sources.files import read_table
from tests.support import get_formatted_plan, settings


@pytest.fixture
def data_dir(spark, data_root):
    """Yield a data directory where sales and customers are too large to broadcast, but their key sets fit."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        yield str(data_root / "sf0.01")


def find_plan_nodes(df, *substrings):
    """Return the plan node descriptions that contain all of the given substrings."""
    _, *nodes = get_formatted_plan(df).split("\n\n")
    return [
        node for node in nodes if all(substring in node for substring in substrings)
    ]


def get_scanned_columns(df, table):
    scans = find_plan_nodes(df, "Scan parquet", f"/{table}.parquet")
    schemas = (scan.partition("ReadSchema: ")[2] for scan in scans)
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


@pytest.mark.parametrize("mart", DAILY_MARTS, ids=lambda mart: mart.name)
def test_mart_scans_sales_once_and_shuffles_only_aggregates(spark, data_dir, mart):
    df = mart.compute(read_star_schema(spark, data_dir))
    (scanned_cols,) = get_scanned_columns(df, "vendas")
    assert "valor_pago" in scanned_cols and scanned_cols.isdisjoint(
        {"data_inclusao", "data_atualizacao"}
    )
    assert find_plan_nodes(df, ") Exchange\n") and not find_plan_nodes(
        df, ") Exchange\n", "valor_venda"
    )


def test_null_checks_are_pushed_down_to_scan(spark, data_dir):
    report = jobs.quality_report(spark, data_dir)
    assert find_plan_nodes(
        report, "/vendas.parquet", "IsNull(id_vendas)", "IsNull(id_clientes)"
    )


def test_affected_file_lookup_pushes_down_key_range(spark, data_dir):
    sales_df = read_table(spark, data_dir, "vendas").select(
        "id_vendas", "_metadata.file_path"
    )
    files_df = KeySet(spark.range(5).toDF("id_vendas")).places_near(
        sales_df, "file_path"
    )
    assert get_scanned_columns(files_df, "vendas") == [{"id_vendas"}]
    assert find_plan_nodes(
        files_df, "GreaterThanOrEqual(id_vendas,", "LessThanOrEqual(id_vendas,"
    )


def test_excluding_broadcastable_keys_avoids_shuffle(spark, data_dir):
    sales_df = read_table(spark, data_dir, "vendas")
    remaining_df = exclude_keys(sales_df, KeySet(sales_df.select("id_vendas")))
    assert find_plan_nodes(remaining_df, "BroadcastHashJoin") and not find_plan_nodes(
        remaining_df, ") Exchange\n"
    )
