"""Test helpers for overriding Spark configuration and comparing results."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from forecourt.runtime.filesystem import from_uri
from forecourt.sources.table import ChangeSet, Snapshot, Table

# Treat every table as large so that jobs exercise their large-scale code paths.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run SQL in DuckDB with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def tuples(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Convert a DataFrame, Arrow table or iterable of rows to a list of tuples."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns), strict=True)
    return [tuple(row) for row in rows]


def _sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def assert_same_rows(actual, expected) -> None:
    """Assert that two tables are equal as multisets of rows, within floating-point tolerance."""
    actual, expected = (
        sorted(tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    result: DataFrame | pa.Table, sql: str, data_dir: str | Path
) -> None:
    """Assert that the result's column names, types and rows match the SQL query's output."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def get_formatted_plan(rows: DataFrame) -> str:
    """Return the physical plan as `explain("formatted")` prints it."""
    with redirect_stdout(StringIO()) as stdout:
        rows.explain("formatted")
    return stdout.getvalue()


def largest_partition_share(rows: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        partition for (partition,) in rows.select(spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def list_data_files(snapshot: Snapshot) -> set[Path]:
    """List the data files in a table snapshot."""
    return {
        Path(from_uri(uri).removeprefix("file:"))
        for uri in snapshot.read().inputFiles()
    }


def corrupt_files(files: Iterable[Path]) -> None:
    """Overwrite data files with invalid content so that any later read fails the test."""
    files = list(files)
    assert files
    for file in files:
        file.write_text("not Parquet")


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def crash_on_publishing(name: str) -> Iterator[None]:
    """Inject and expect a crash just before a new snapshot of the named table is published."""
    original_publish = Table.publish

    def failing_publish(
        table: Table, snapshot: Snapshot, delta: ChangeSet | None = None
    ) -> None:
        if table.path.endswith(f"/{name}") and snapshot.paths:
            raise SimulatedCrash(f"crashed before publishing {name}")
        original_publish(table, snapshot, delta)

    with patch.object(Table, "publish", failing_publish), pytest.raises(
        Exception, match="crashed before"
    ):
        yield
