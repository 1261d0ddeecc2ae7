from datetime import timedelta
from decimal import Decimal

import pytest

from forecourt.errors import MissingColumnError, NullKeyError
from forecourt.ingestion.audits import compare_with_source
from forecourt.ingestion.load import IngestionError, try_ingest, ingest, load_table
from forecourt.ingestion.marks import WatermarkPolicy, Marks
from forecourt.ingestion.repairs import (
    backfill_missing,
    deduplicate,
    purge_deleted,
    resync,
)
from forecourt.jobs import extract_sales_incremental, replay_daily_loads
from forecourt.sources.files import FolderSource, read_tables
from tests.networks import (
    as_exports,
    parse_timestamp,
    make_sale,
    random_dirty_network,
    example_network,
    example_source_sales,
    write_network,
)
from tests.support import (
    assert_same_rows,
    crash_on_publishing,
    corrupt_files,
    list_data_files,
    get_formatted_plan,
    tuples,
)

KEY = "id_vendas"


@pytest.fixture
def start(spark, warehouse, tmp_path):
    """Return a factory that seeds the warehouse sales table and creates a source to load from."""

    def seed_and_create_source(target_rows, source_rows):
        network = {
            **as_exports(example_network()),
            "vendas": target_rows,
            "source_vendas": source_rows,
        }
        data_dir = write_network(tmp_path / "data", network)
        warehouse.seed(data_dir, ["vendas"])
        return FolderSource(spark, data_dir)

    return seed_and_create_source


@pytest.fixture
def source(start):
    return start(example_network()["vendas"], example_source_sales())


def read_amounts(warehouse):
    return dict(tuples(warehouse.read("vendas").select(KEY, "valor_pago")))


def test_incremental_load_selects_only_new_keys_and_recent_changes(source, warehouse):
    assert load_table(source, warehouse, "vendas").rows_loaded == 5
    expected = {1: 110, 2: 200, 3: None, 4: 50, 6: 80, 7: 100, 8: 100, 9: 100}
    assert read_amounts(warehouse) == expected
    assert Marks.of(warehouse.read("vendas"), KEY) == Marks(
        8, 9, parse_timestamp("2024-03-05")
    )

    assert load_table(source, warehouse, "vendas").rows_loaded == 1
    assert read_amounts(warehouse) == expected


def test_extract_returns_selection_reasons_in_key_order(spark, source):
    batch = extract_sales_incremental(spark, source.data_dir).select(KEY, "reason")
    assert tuples(batch) == [
        (1, "time"),
        (6, "time"),
        (7, "both"),
        (8, "key"),
        (9, "key"),
    ]


def test_watermark_filters_are_pushed_down_to_parquet_scan(source):
    batch = source.extract(
        "vendas", Marks(5, 6, parse_timestamp("2024-03-01")).selects(KEY), 6
    )
    (pushed_filters,) = (
        line
        for line in get_formatted_plan(batch).splitlines()
        if line.startswith("PushedFilters")
    )
    assert (
        "GreaterThan(id_vendas,6)" in pushed_filters
        and "GreaterThanOrEqual(data_inclusao" in pushed_filters
    )


@pytest.mark.parametrize(
    "landed", [[], [make_sale(5, "1", created=None), make_sale(9, "1", created=None)]]
)
def test_loads_all_rows_without_time_watermark(start, warehouse, landed):
    source = start(landed, [make_sale(-1), make_sale(0, created=None), make_sale(5)])
    assert load_table(source, warehouse, "vendas").rows_loaded == 3
    assert read_amounts(warehouse) == {
        -1: 100,
        0: 100,
        5: 100,
        **({9: 1} if landed else {}),
    }


def test_timezone_aware_watermark_includes_boundary_rows(source, warehouse):
    timestamp_cols = ("data_inclusao", "data_atualizacao")
    target_df = warehouse.read("vendas")
    tz_aware_df = target_df.withColumns(
        {name: target_df[name].cast("timestamp") for name in timestamp_cols}
    )
    assert tuples(
        tz_aware_df.filter(Marks.of(tz_aware_df, KEY).selects(KEY)).select(KEY)
    ) == [(6,)]


def test_watermark_policy_recovers_updates_hidden_by_future_timestamp(start, warehouse):
    future_dated_sale = make_sale(4, updated="2042-02-01")
    updates = [
        make_sale(1, "1", updated="2024-02-02"),
        make_sale(2, "2", updated="2024-01-31"),
        make_sale(3, "3", updated="2024-01-30 23:59:59.999999"),
    ]
    source = start(
        [make_sale(1), make_sale(2), make_sale(3), future_dated_sale],
        [*updates, future_dated_sale],
    )
    today = parse_timestamp("2024-02-03")
    for policy, expected in (
        (WatermarkPolicy(), [100, 100, 100]),
        (WatermarkPolicy(today), [1, 100, 100]),
        (WatermarkPolicy(today, timedelta(days=2)), [1, 2, 100]),
    ):
        load_table(source, warehouse, "vendas", policy)
        assert read_amounts(warehouse) == dict(enumerate([*expected, 100], start=1))


def test_one_failing_table_does_not_stop_the_others(start, warehouse):
    source = start([make_sale(1)], [make_sale(2), make_sale(None)])
    with pytest.raises(IngestionError) as exc_info:
        ingest(source, warehouse)
    assert isinstance(exc_info.value.failures["vendas"], NullKeyError)
    assert len(exc_info.value.loads) == 6 and warehouse.read("cidades").count() == 4
    assert read_amounts(warehouse) == {1: 100}


def test_missing_export_does_not_fall_back_to_landing_file(spark, warehouse, tmp_path):
    network = {**as_exports(example_network()), "vendas": [make_sale(1)]}
    del network["source_vendas"]
    source = FolderSource(spark, write_network(tmp_path / "data", network))
    report, failed = try_ingest(source, warehouse.seed(source.data_dir, ["vendas"]))
    assert failed == ["vendas"] and warehouse.table("vendas").version() == 1
    assert_same_rows(report.groupBy("status").count(), [("loaded", 6), ("failed", 1)])

    write_network(tmp_path / "data", {"source_vendas": [make_sale(2)]})
    report, failed = try_ingest(source, warehouse, failed)
    assert not failed and tuples(report) == [("vendas", "loaded", 1, 2, None)]


def test_next_extract_reads_only_last_batch_for_watermarks(spark, source, warehouse):
    load_table(source, warehouse, "vendas")
    snapshot = warehouse.table("vendas").snapshot()
    batch, _ = warehouse.table("vendas").changes(1, snapshot)
    corrupt_files(list_data_files(snapshot) - list_data_files(batch))
    assert Marks.of_table(snapshot, KEY) == Marks(8, 9, parse_timestamp("2024-03-05"))
    extract = extract_sales_incremental(spark, source.data_dir, warehouse.root)
    assert tuples(extract.select(KEY, "reason")) == [(1, "time")]


def test_columns_are_matched_by_name(source, warehouse):
    table = warehouse.table("vendas")
    reordered_df = table.replace(
        table.read().selectExpr("'kept' AS note", *table.read().columns[::-1])
    )
    load_table(source, warehouse, "vendas")
    assert table.read().columns == reordered_df.columns
    actual_df = table.read().filter("id_vendas < 3").select(KEY, "valor_pago", "note")
    assert_same_rows(actual_df, [(1, Decimal(110), None), (2, Decimal(200), "kept")])


def test_raises_when_source_column_is_missing_from_target(source, warehouse):
    warehouse.table("vendas").replace(warehouse.read("vendas").drop("valor_pago"))
    with pytest.raises(MissingColumnError, match="valor_pago"):
        load_table(source, warehouse, "vendas")


def test_repairs_purge_deleted_rows_and_backfill_missing_rows(source, warehouse):
    table = warehouse.table("vendas")
    source_df = source.read("vendas")

    def get_differences():
        diff_df = compare_with_source(table.read(), source_df, KEY)
        return {key: kind for key, _, kind in tuples(diff_df)}

    load_table(source, warehouse, "vendas")
    assert get_differences() == {2: "stale", 3: "deleted_at_source", 5: "never_loaded"}
    assert [purge_deleted(table, source_df, KEY) for _ in range(2)] == [1, 0]
    assert [backfill_missing(table, source_df, KEY).count() for _ in range(2)] == [1, 0]
    assert get_differences() == {2: "stale"}


def test_resync_matches_source_and_preserves_null_key_rows(start, warehouse, any_scale):
    network = random_dirty_network(seed=2)
    source_df = start(network["vendas"], network["source_vendas"]).read("vendas")
    table = warehouse.table("vendas")
    resync(table, source_df, KEY)
    null_key_rows = [row for row in network["vendas"] if row[0] is None]
    assert_same_rows(table.read(), network["source_vendas"] + null_key_rows)
    assert resync(table, source_df, KEY).count() == 0 and table.version() == 2


def test_deduplicate_recovers_from_crash_without_losing_or_duplicating_rows(
    start, warehouse
):
    target_rows = random_dirty_network(seed=2)["vendas"]
    start(target_rows, [])
    table = warehouse.table("vendas")
    discards = warehouse.table("discards")
    with crash_on_publishing("vendas"):
        deduplicate(table, discards, KEY)
    for _ in range(2):
        deduplicate(table, discards, KEY)
        assert_same_rows(table.read().unionByName(discards.read()), target_rows)
        assert table.read().count() == len({row[0] for row in target_rows} - {None})


def load_day_by_day(target_rows, feed):
    def get_change_time(row):
        return row[-1] or row[-2]

    def get_watermarks():
        keys = (row[0] for row in target_rows if row[0] is not None)
        return max(keys, default=0), max(
            filter(None, map(get_change_time, target_rows)), default=None
        )

    report = []
    for day in sorted({change[1] for change in feed}):
        sorted_changes = sorted(
            (change for change in feed if change[1] == day), key=lambda c: c[0]
        )
        latest_by_key = {change[2]: change[2:] for change in sorted_changes}
        max_key, max_time = get_watermarks()
        upserts = {
            key: row
            for key, row in latest_by_key.items()
            if not max_time
            or key > max_key
            or (get_change_time(row) and get_change_time(row) >= max_time)
        }
        target_rows = [row for row in target_rows if row[0] not in upserts] + list(
            upserts.values()
        )
        report.append(
            (day, len(latest_by_key), len(upserts), len(target_rows), *get_watermarks())
        )
    return report, target_rows


def negative_key_network():
    def make_change(sequence_number, day, key, created):
        return (
            sequence_number,
            parse_timestamp(day).date(),
            *make_sale(key, created=created),
        )

    feed = [
        make_change(1, "2024-03-01", -1, "2024-01-01"),
        make_change(2, "2024-03-02", -2, "2024-01-01"),
        make_change(3, "2024-03-02", -9, "2024-03-02"),
        make_change(4, "2024-03-03", -5, None),
    ]
    return {"vendas": [make_sale(None)], "feed_vendas": feed}


@pytest.mark.parametrize(
    "network",
    [
        random_dirty_network(seed=3),
        {**random_dirty_network(seed=4), "vendas": []},
        {**random_dirty_network(seed=4), "feed_vendas": []},
        negative_key_network(),
    ],
    ids=["tangled", "empty table", "empty feed", "negative keys"],
)
def test_replay_matches_sequential_daily_loads(spark, warehouse, tmp_path, network):
    expected_report, expected_rows = load_day_by_day(
        network["vendas"], network["feed_vendas"]
    )
    data_dir = write_network(tmp_path / "data", network)
    assert_same_rows(
        replay_daily_loads(spark, data_dir, warehouse.root), expected_report
    )
    assert_same_rows(warehouse.read("vendas"), expected_rows)


def test_replay_matches_sequential_daily_loads_on_typical_data(
    spark, data_root, large_scale
):
    data_dir = data_root / "sf0.001"
    tables = read_tables(spark, str(data_dir), ["vendas", "feed_vendas"]).values()
    expected_report, _ = load_day_by_day(*map(tuples, tables))
    assert_same_rows(replay_daily_loads(spark, str(data_dir)), expected_report)
