"""Check that streaming results are unaffected by file order, batching, redelivery and restarts."""

import random

import pytest

from forecourt import jobs
from forecourt.definitions import render_sql_definition
from forecourt.errors import MissingTableError
from tests.networks import parse_timestamp, make_sale, random_dirty_network, write_rows
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    crash_on_publishing,
    corrupt_files,
    list_data_files,
)


def test_raises_when_feed_is_missing(spark, tmp_path):
    with pytest.raises(MissingTableError, match="feed_vendas"):
        jobs.stream_load_ledger(spark, str(tmp_path))


def make_change(sequence_number, *row):
    return (sequence_number, parse_timestamp("2024-03-01").date(), *row)


def test_rewriting_change_log_does_not_double_count_changes(
    spark, warehouse, tmp_path, large_scale
):
    feed = random_dirty_network(seed=7)["feed_vendas"]
    data_dir = tmp_path / "data"
    for part, changes in enumerate((feed[:80], feed[60:])):
        write_rows(
            data_dir / "feed_vendas.parquet" / f"{part}.parquet", "feed_vendas", changes
        )
        counts = jobs.stream_dealership_activity(spark, str(data_dir), warehouse.root)
        warehouse.table("dealership_changes").replace(
            warehouse.read("dealership_changes")
        )
    assert_matches_sql(
        counts, render_sql_definition("stream_dealership_activity"), data_dir
    )


def test_ledger_replay_is_idempotent_and_reads_only_affected_days(
    spark, warehouse, tmp_path
):
    feed_dir = tmp_path / "data" / "feed_vendas.parquet"
    write_rows(
        feed_dir / "first.parquet", "feed_vendas", [make_change(1, *make_sale(1))] * 2
    )
    jobs.stream_load_ledger(spark, str(feed_dir.parent), warehouse.root)
    first_day_files = list_data_files(warehouse.table("delivered_changes").snapshot())

    next_day = parse_timestamp("2024-03-02").date()
    write_rows(
        feed_dir / "second.parquet", "feed_vendas", [(5000, next_day, *make_sale(2))]
    )
    with crash_on_publishing("load_ledger"):
        jobs.stream_load_ledger(spark, str(feed_dir.parent), warehouse.root)
    corrupt_files(first_day_files)
    ledger = jobs.stream_load_ledger(spark, str(feed_dir.parent), warehouse.root)
    expected = [(parse_timestamp("2024-03-01").date(), 2, 1), (next_day, 1, 1)]
    assert_same_rows(ledger.select("file_date", "rows_received", "changes"), expected)
