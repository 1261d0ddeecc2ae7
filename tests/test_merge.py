from decimal import Decimal
from itertools import permutations
from pathlib import Path

import pytest
from pyspark import TaskContext

from forecourt.errors import NullKeyError
from forecourt.operators.merge import append_rows, delete_by_keys, upsert, upsert_latest
from forecourt.runtime.frames import create_local_df
from tests.support import assert_same_rows, crash_on_publishing, list_data_files

STORED_ROWS = [(1, "a"), (1, "b"), (2, "c"), (2, "c"), (None, "d")]


@pytest.fixture
def things(spark):
    return lambda *rows: create_local_df(spark, rows, "id bigint, value string")


def list_table_paths(table):
    return set(Path(table.path.removeprefix("file:")).rglob("*"))


def test_upsert_replaces_all_rows_with_matching_keys(table, things, any_scale):
    table.replace(things(*STORED_ROWS))
    batch = [(1, "x"), (3, "y"), (3, "z")]
    for _ in range(2):
        assert upsert(table, things(*batch), ["id"]) == 3
        assert_same_rows(table.read(), STORED_ROWS[2:] + batch)


def test_empty_batch_writes_nothing(table, things):
    table.replace(things(*STORED_ROWS))
    paths_before = list_table_paths(table)
    assert upsert(table, things(), ["id"]) == 0
    assert append_rows(table, things()).count() == 0
    assert delete_by_keys(table, things().select("id")) == 0
    assert list_table_paths(table) == paths_before


def test_upsert_rejects_null_key_without_leaving_files(table, things):
    table.replace(things(*STORED_ROWS))
    paths_before = list_table_paths(table)
    with pytest.raises(NullKeyError):
        upsert(table, things((1, "x"), (None, "y")), ["id"])
    assert list_table_paths(table) == paths_before


def test_crash_before_commit_leaves_table_unchanged(table, things):
    table.replace(things(*STORED_ROWS))
    with crash_on_publishing("things"):
        upsert(table, things((1, "x")).selectExpr("id", "1 AS other"), ["id"])
    assert_same_rows(table.read(), STORED_ROWS)


def test_task_retries_do_not_duplicate_rows(spark, table, things):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose for the test")

    table.replace(things(*STORED_ROWS))
    batch = spark.range(2, 30_002, numPartitions=2).selectExpr("id", "'new' AS value")
    assert (
        upsert(table, batch.mapInArrow(fail_on_first_attempt, batch.schema), ["id"])
        == 30_000
    )
    counts = table.read().groupBy("value").count()
    assert_same_rows(counts, [("a", 1), ("b", 1), ("d", 1), ("new", 30_000)])


def test_upsert_rewrites_only_files_with_matching_keys(spark, table, things, any_scale):
    table.replace(
        spark.range(40_960, numPartitions=10).selectExpr("id", "'old' AS value"), "id"
    )
    files_before = list_data_files(table.snapshot())
    upsert(table, things((5, "new"), (40_000, "new"), (10**12, "new")), ["id"])
    assert len(files_before - list_data_files(table.snapshot())) == 2
    assert_same_rows(
        table.read().groupBy("value").count(), [("old", 40_958), ("new", 3)]
    )
    assert table.snapshot().rows == 40_961


def test_changes_returns_rows_added_and_removed_by_merges(table, things):
    table.replace(things(*STORED_ROWS))
    upsert(table, things((1, "x")), ["id"])
    delete_by_keys(table, things((2, "")).select("id"))
    append_rows(table, things((4, "y")))
    added, removed = table.changes(1, table.snapshot())
    assert_same_rows(added.read(), [(1, "x"), (4, "y")])
    assert_same_rows(removed.read(), STORED_ROWS[:4])
    table.replace(things())
    assert table.changes(1, table.snapshot()) is None


def test_delete_returns_row_count_not_key_count(table, things, any_scale):
    table.replace(things(*STORED_ROWS))
    assert (
        delete_by_keys(
            table, things((1, ""), (1, ""), (9, ""), (None, "")).select("id")
        )
        == 2
    )
    assert_same_rows(table.read(), STORED_ROWS[2:])


def test_append_matches_columns_by_name(table, things):
    table.replace(things((1, "a")))
    assert_same_rows(
        append_rows(table, things((1, "b")).select("value", "id")), [(1, "b")]
    )
    assert_same_rows(table.read(), [(1, "a"), (1, "b")])


def test_adding_dropping_and_widening_columns_preserves_existing_files(
    spark, table, large_scale
):
    table.replace(
        create_local_df(
            spark, [(1, Decimal("1.50"), 7)], "id long, paid dec(10,2), old int"
        )
    )
    files_before = list_data_files(table.snapshot())
    evolved_schema = "id long, paid dec(14,2), new string"
    batch = create_local_df(spark, [(5000, Decimal(10**11), "n")], evolved_schema)
    upsert(table, batch, ["id"])
    assert table.read().dtypes == batch.dtypes
    assert_same_rows(
        table.read(), [(1, Decimal("1.50"), None), (5000, Decimal(10**11), "n")]
    )
    assert files_before <= list_data_files(table.snapshot())


def test_re_adding_dropped_column_does_not_restore_old_values(
    table, things, large_scale
):
    table.replace(things((1, "forgotten")))
    upsert(table, things((5000, "")).select("id"), ["id"])
    upsert(table, things((9000, "new")), ["id"])
    assert_same_rows(table.read(), [(1, None), (5000, None), (9000, "new")])


def test_non_widening_type_change_casts_existing_rows(table, things):
    table.replace(things((1, "10")))
    upsert(table, things().selectExpr("id", "int(value) AS value"), ["id"])
    assert_same_rows(table.read(), [(1, 10)])


def test_upsert_latest_is_independent_of_batch_order(warehouse, things):
    batches = [
        [(1, "b"), (2, None)],
        [(1, "a"), (2, "a"), (3, None)],
        [(1, "b"), (1, None)],
    ]
    for index, ordered_batches in enumerate(permutations(batches)):
        table = warehouse.table(f"order_{index}")
        for batch in ordered_batches:
            upsert_latest(table, things(*batch), ["id"], ["value"])
        assert_same_rows(table.read(), [(1, "b"), (2, "a"), (3, None)])
