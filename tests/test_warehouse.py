"""Tests for warehouse builds and daily runs, using datasets small enough to verify by hand."""

from decimal import Decimal
from pathlib import Path

import pytest

from forecourt import jobs
from forecourt.catalog import FACT, LANDING_TABLES
from forecourt.definitions import render_sql_definition
from forecourt.errors import MissingTableError, SettingError
from forecourt.marts.sales import DAILY_MARTS
from forecourt.models.fact import build_fact_rows, refresh_fact
from forecourt.models.star import build_stages_and_dimensions
from forecourt.operators.merge import append_rows
from forecourt.plans.build import STORED_MODELS, build, build_from_own_tables
from forecourt.plans.daily import run_daily_pipeline
from forecourt.quality.rules import CHECKS
from forecourt.sources.files import FolderSource, export_name, read_tables
from forecourt.sources.warehouse import Warehouse
from tests.networks import (
    as_exports,
    parse_timestamp,
    clean_network,
    make_sale,
    example_network,
    example_source_sales,
    write_network,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    crash_on_publishing,
    corrupt_files,
    list_data_files,
    get_formatted_plan,
    settings,
    tuples,
)


@pytest.fixture
def worked(tmp_path):
    network = example_network() | as_exports(example_network())
    return write_network(
        tmp_path / "worked", {**network, "source_vendas": example_source_sales()}
    )


@pytest.fixture
def land(spark, tmp_path_factory):
    def create_landing_tables(network):
        data_dir = write_network(tmp_path_factory.mktemp("landing"), network)
        return read_tables(spark, data_dir, LANDING_TABLES)

    return create_landing_tables


def test_check_counts_by_kind():
    kinds = [check.kind for check in set(CHECKS)]
    assert [kinds.count(kind) for kind in ("not_null", "unique", "relationships")] == [
        34,
        14,
        8,
    ]


EXPECTED_MARTS = {
    "sales_by_dealership": [
        (2, "Loja Sul", "Embu-Guaçu", "SÃO PAULO", 1, None, None),
        (1, "Loja Centro", "São Paulo", "SÃO PAULO", 3, Decimal("350.01"), 116.67),
    ],
    "sales_by_month": [
        (parse_timestamp("2024-01-01"), 1, Decimal("100.01"), 100.01),
        (parse_timestamp("2024-02-01"), 3, Decimal("250.00"), 125.0),
        (None, 1, Decimal("80.00"), 80.0),
    ],
    "sales_by_vehicle": [
        (2, "suv GT", "SUV", Decimal("200.00"), 2, Decimal("200.00"), 200.0),
        (1, "sedan lx", "Sedan", Decimal("100.01"), 2, Decimal("180.01"), 90.005),
    ],
    "sales_by_seller": [
        (1, "Ana-Maria Silva", "Loja Centro", 3, Decimal("230.01"), 76.67),
        (2, "João D'ávila", "Loja Sul", 2, Decimal("200.00"), 200.0),
    ],
}


@pytest.mark.parametrize("job", EXPECTED_MARTS)
def test_marts_return_expected_rows_in_display_order(spark, worked, job):
    expected = [(*row[:-1], pytest.approx(row[-1])) for row in EXPECTED_MARTS[job]]
    assert tuples(getattr(jobs, job)(spark, worked)) == expected


def test_build_reports_only_expected_check_failures(spark, land, warehouse):
    outcome = build(land(example_network()), warehouse)
    failures = {
        (c.model, c.column, c.kind): n for c, n in outcome.failures.items() if n
    }
    assert failures == {
        ("stg_veiculos", "valor", "not_null"): 1,
        ("dim_veiculos", "valor_sugerido", "not_null"): 1,
        ("stg_vendas", "id_clientes", "not_null"): 1,
        (FACT, "cliente_id", "not_null"): 1,
        ("dim_cidades", "estado_id", "relationships"): 1,
        (FACT, "veiculo_id", "relationships"): 1,
    }
    assert len(outcome.models) == 18 and len(list(Path(warehouse.root).iterdir())) == 11
    assert_same_rows(
        spark.table("stg_clientes").select("cliente", "endereco"),
        [(" Carla Souza", "Rua A, 1"), ("Davi Lima", "\tRua B")],
    )


def test_checks_match_sql_when_parent_keys_are_broadcast(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        report = jobs.quality_report(spark, data_dir)
        assert "_members" in get_formatted_plan(report)
        assert_matches_sql(report, render_sql_definition("quality_report"), data_dir)


def test_build_raises_on_missing_landing_table(spark, tmp_path):
    network = {
        name: rows for name, rows in clean_network().items() if name != "cidades"
    }
    with pytest.raises(MissingTableError, match="cidades"):
        jobs.build_warehouse(spark, write_network(tmp_path, network))


def test_gated_build_skips_only_models_downstream_of_failure(land, warehouse):
    network = clean_network()
    baseline = build(land(network), warehouse, gated=True)
    assert (
        not baseline.failed
        and len(baseline.failures) == 56
        and len(baseline.models) == 18
    )

    network["cidades"].append((2, "órfã", 99, None, None))
    outcome = build(land(network), warehouse, gated=True)
    not_passed = {
        m: outcome.status(m) for m in outcome.layers if outcome.status(m) != "passed"
    }
    assert not_passed == {
        "dim_cidades": "failed",
        "analise_vendas_concessionaria": "skipped",
    }
    assert outcome.failed
    assert warehouse.table("analise_vendas_concessionaria").version() == 1
    assert warehouse.table("analise_vendas_veiculo").version() == 2


def test_relationship_check_is_skipped_when_parent_is_skipped(land, warehouse):
    network = clean_network()
    network["estados"] *= 2
    outcome = build(land(network), warehouse, gated=True)
    assert (
        outcome.status("dim_estados") == "skipped"
        and outcome.status("dim_cidades") == "passed"
    )
    assert sum(check.model == "dim_cidades" for check in outcome.failures) == 3


def test_trusted_mart_totals_reconcile_with_fact(spark, data_root, warehouse):
    report = jobs.build_warehouse_trusted(
        spark, str(data_root / "sf0.001"), warehouse.root
    )
    assert set(tuples(report.select("status"))) == {("passed",)}
    trusted = Warehouse(spark, f"{warehouse.root}/trusted")
    expected = trusted.read(FACT).selectExpr("count(*)", "sum(valor_venda)").first()
    assert expected[0] > 0
    for mart in DAILY_MARTS:
        totals = trusted.read(mart.name).selectExpr(
            "sum(quantidade_vendas)", "sum(faturamento)"
        )
        assert_same_rows(totals, [expected])


def test_full_refresh_recovers_sales_missed_by_timestamp_based_merge(
    spark, worked, warehouse
):
    merged_df = jobs.fact_sales_incremental(spark, worked, warehouse.root)
    amounts = dict(tuples(merged_df.select("venda_id", "valor_venda")))
    assert amounts == {1: 110, 2: 200, 3: None, 4: 50, 6: 80, 7: 100}
    missed_df = jobs.fact_sales_full_refresh(spark, worked, warehouse.root)
    assert_same_rows(
        missed_df, [(8, 0, 1, None, Decimal(100)), (9, 0, 1, None, Decimal(100))]
    )


def test_sale_without_timestamp_loads_when_fact_is_missing_but_not_when_empty(
    land, table
):
    landing = land(
        {**clean_network(), "vendas": [make_sale(1), make_sale(2, created=None)]}
    )
    dimensions = build_stages_and_dimensions(landing)
    fact_df = refresh_fact(table, landing["vendas"], dimensions)
    assert fact_df.count() == 2
    table.replace(fact_df.limit(0))
    assert refresh_fact(table, landing["vendas"], dimensions).count() == 1


def test_incremental_merge_skips_old_landing_files(land, warehouse, table):
    landing = land({**clean_network(), "vendas": [make_sale(1, created="2024-01-01")]})
    dimensions = build_stages_and_dimensions(landing)
    sales_table = warehouse.table("vendas")
    (old_file,) = sales_table.replace(landing["vendas"]).inputFiles()

    def append_and_refresh(row):
        append_rows(sales_table, land({**clean_network(), "vendas": [row]})["vendas"])
        return refresh_fact(
            table, sales_table.read(), dimensions, stored_sales=sales_table.snapshot()
        )

    append_and_refresh(make_sale(2))
    # Corrupt the file so that the test fails if it is read again.
    Path(old_file.removeprefix("file://")).write_text("not Parquet")
    assert_same_rows(
        append_and_refresh(make_sale(3)).select("venda_id"), zip([1, 2, 3])
    )


def test_large_sales_table_is_not_shuffled_with_few_duplicate_dimension_keys(
    spark, land, warehouse
):
    landing = land(clean_network())
    for name in ("vendas", "clientes"):
        seed_df = landing[name].limit(1).drop(f"id_{name}")
        large_df = seed_df.selectExpr(
            f"explode(sequence(1L, 100000L) || array(1L)) AS id_{name}", "*"
        )
        landing[name] = warehouse.table(name).replace(large_df)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        fact_df = build_fact_rows(
            landing["vendas"], build_stages_and_dimensions(landing)
        )
        shuffles = [
            node
            for node in get_formatted_plan(fact_df).split("\n\n")
            if ") Exchange\n" in node
        ]
        assert not any("venda_id" in node for node in shuffles)
        assert fact_df.count() == 2 * 100_001


def test_daily_pipeline_supports_common_database_column_types(
    spark, warehouse, tmp_path
):
    def create_source(name, sales):
        raw_dir = write_network(
            tmp_path / name / "plain", {**example_network(), "vendas": sales}
        )
        for table, df in read_tables(spark, raw_dir, LANDING_TABLES).items():
            type_map = {
                "bigint": "int",
                "timestamp_ntz": "timestamp",
                "decimal(12,3)": "dec(38,18)",
            }
            target_types = {
                column: type_map.get(dtype, dtype) for column, dtype in df.dtypes
            }
            if "id_clientes" in target_types:
                target_types["id_clientes"] = "bigint"
            cast_df = df.withColumns(
                {c: df[c].cast(dtype) for c, dtype in target_types.items()}
            )
            cast_df.write.parquet(
                str(tmp_path / name / f"{export_name(table)}.parquet")
            )
        return FolderSource(spark, str(tmp_path / name))

    run_daily_pipeline(create_source("first", example_network()["vendas"]), warehouse)
    after_watermark = make_sale(1, "110", updated="2024-03-01 00:00:01")
    before_watermark = make_sale(2, "999", updated="2024-02-29 23:59:59")
    outcome = run_daily_pipeline(
        create_source("second", [after_watermark, before_watermark]), warehouse
    )
    amounts = dict(tuples(outcome.models[FACT].select("venda_id", "valor_venda")))
    assert amounts == {1: 110, 2: 200, 3: None, 4: 50, 6: 80}
    assert sum(outcome.failures.values()) == 6


def read_stored_tables(warehouse):
    names = [folder.name for folder in Path(warehouse.root).iterdir()]
    return {name: tuples(df) for name, df in warehouse.read_all(names).items()}


def test_daily_run_recovers_from_crash_at_any_stage(spark, worked, warehouse, tmp_path):
    baseline = Warehouse(spark, str(tmp_path / "undisturbed"))
    jobs.daily_run(spark, worked, baseline.root)

    jobs.fact_sales_full(spark, worked, warehouse.root)
    for name in ("vendas", FACT, "analise_vendas_veiculo"):
        with crash_on_publishing(name):
            jobs.daily_run(spark, worked, warehouse.root)
    jobs.daily_run(spark, worked, warehouse.root)

    expected = read_stored_tables(baseline)
    actual = read_stored_tables(warehouse)
    assert actual.keys() == expected.keys() and len(actual["check_results"]) == 56
    for name, rows in expected.items():
        assert_same_rows(actual[name], rows)


@pytest.mark.parametrize("crashing", [FACT, "analise_vendas_temporal"])
def test_monthly_refresh_recovers_from_crash(spark, warehouse, tmp_path, crashing):
    before_watermark = make_sale(2, "50", sold="2024-02-10", created="2024-01-01")
    network = {**clean_network(), "vendas": [make_sale(1), before_watermark]}
    network["source_vendas"] = [make_sale(1, sold="2024-03-15", updated="2024-04-01")]
    data_dir = write_network(tmp_path / "data", network)
    jobs.fact_sales_full(spark, data_dir, warehouse.root)
    jobs.sales_by_month(spark, data_dir, warehouse.root)
    with crash_on_publishing(crashing):
        jobs.sales_by_month_refresh(spark, data_dir, warehouse.root)
    refreshed_df = jobs.sales_by_month_refresh(spark, data_dir, warehouse.root)
    assert_same_rows(
        refreshed_df.select("mes_venda", "faturamento", "refreshed"),
        [
            (parse_timestamp("2024-02-01"), Decimal(50), False),
            (parse_timestamp("2024-03-01"), Decimal(100), True),
        ],
    )


def test_price_outliers_are_strictly_below_half_or_above_twice_the_median(
    spark, tmp_path
):
    amounts = {
        1: ["49.99", "50", "100", "200", "200.01"],
        2: ["50", "50.01", "100", "100.01", "200.01", "200.02"],
    }
    sales = [
        make_sale(0, paid, vehicle=vehicle)
        for vehicle in amounts
        for paid in amounts[vehicle]
    ]
    outliers_df = jobs.price_outliers(spark, write_network(tmp_path, {"vendas": sales}))
    assert_same_rows(
        outliers_df.drop("id_vendas"),
        [
            (1, Decimal("49.99"), 100.0, "low"),
            (1, Decimal("200.01"), 100.0, "high"),
            (2, Decimal("50.00"), 100.005, "low"),
            (2, Decimal("200.02"), 100.005, "high"),
        ],
    )


def test_dashboard_extract_removes_stale_month_partitions(
    spark, worked, warehouse, tmp_path
):
    def export_and_list_partitions(data_dir):
        jobs.dashboard_extract(spark, data_dir, warehouse.root)
        return sorted(folder.name for folder in Path(warehouse.root).rglob("mes=*"))

    assert export_and_list_partitions(worked) == [
        "mes=2024-01",
        "mes=2024-02",
        "mes=unknown",
    ]
    single_sale_dir = write_network(
        tmp_path, {**clean_network(), "vendas": [make_sale(1)]}
    )
    assert export_and_list_partitions(single_sale_dir) == ["mes=2024-01"]
    assert spark.read.parquet(f"{warehouse.root}/dashboard_extract").count() == 1


def test_selected_mart_is_rebuilt_from_stored_fact(spark, worked, warehouse):
    build_from_own_tables(warehouse.seed(worked, LANDING_TABLES))
    corrupt_files(list_data_files(warehouse.table("vendas").snapshot()))
    sellers = warehouse.table("vendedores")
    sellers.replace(
        sellers.read().filter("id_vendedores = 1").replace(1, 2, "id_concessionarias")
    )

    selection = ["analise_vendas_vendedor", "dim_vendedores"]
    outcome = build_from_own_tables(warehouse, selection)
    expected_row = (1, "Ana-Maria Silva", "Loja Sul", 3, Decimal("230.01"), 76.67)
    assert_same_rows(warehouse.read(selection[0]), [expected_row])
    assert {name for name in STORED_MODELS if warehouse.table(name).version() > 1} == {
        *selection
    }
    assert [check.model for check in outcome.failures] == ["dim_vendedores"] * 4


def test_invalid_model_selection_writes_nothing(worked, warehouse):
    warehouse.seed(worked, ["veiculos"])
    with pytest.raises(SettingError, match="dim_carros"):
        build_from_own_tables(warehouse, ["dim_veiculos", "dim_carros"])
    with pytest.raises(MissingTableError, match=FACT):
        build_from_own_tables(warehouse, ["dim_veiculos", "analise_vendas_veiculo"])
    assert warehouse.table_names() == ["veiculos"]


def test_small_fact_with_join_fanout_is_written_in_parallel(spark, tmp_path):
    network = {**clean_network(), "vendas": [make_sale(key) for key in range(200)]}
    network["veiculos"] *= 20
    network["concessionarias"] *= 20
    fact_df = jobs.fact_sales_full(spark, write_network(tmp_path, network))
    assert fact_df.count() == 200 * 400 and len(fact_df.inputFiles()) >= 8
