"""Versioned Parquet tables with atomic commits.

Spark cannot overwrite files that it is reading, and a partial write must not corrupt a table. Each
write is therefore staged in a new folder under `data/`, then committed by adding a numbered
manifest under `versions/` that lists the table's folders. Readers use the latest manifest.
Keyed writes are partitioned into folders of adjacent keys. A manifest can reference folders from
earlier versions, so a merge rewrites only the affected folders.

A table supports one writer at a time. Earlier versions are retained and remain readable.
"""

import json
import logging
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, spark_partition_id, when
from pyspark.sql.types import IntegralType, NumericType, StructType

from forecourt.catalog import CREATED_AT, UPDATED_AT
from forecourt.errors import MissingTableError
from forecourt.functions import epoch_micros
from forecourt.runtime import filesystem

log = logging.getLogger(__name__)

_CHANGED_AT = "changed_at"
_KEY_RANGE = "key_range"
_EXCLUDED_FOLDER = "set_aside"

# Maximum tasks in a keyed write that get their own folder. The rest share one folder per key range.
_MAX_TASK_FOLDERS = 64


def _key_range(rows: DataFrame, key: str) -> Column:
    """Bucket keys into ranges that widen from a million ids, so a few thousand cover all keys."""
    if not isinstance(rows.schema[key].dataType, NumericType):
        return lit(0)
    return F.expr(f"floor(256 * asinh(double(`{key}`) / {1 << 28}))")


def repartition_by_key_range(rows: DataFrame, key: str) -> DataFrame:
    """Rebalance rows by key range so that many input splits do not produce many small files."""
    bucketed_df = rows.withColumn(_KEY_RANGE, _key_range(rows, key))
    return bucketed_df.hint("rebalance", _KEY_RANGE).drop(_KEY_RANGE)


def _to_epoch_micros(timestamp: datetime) -> int:
    return (timestamp - datetime(1970, 1, 1)) // timedelta(microseconds=1)


class ChangeSet(NamedTuple):
    """The folders containing the rows added and removed by a merge."""

    added: Sequence[str] = ()
    removed: Sequence[str] = ()


@dataclass(frozen=True)
class Snapshot:
    """An immutable set of Parquet folders, read with a single schema.

    `version` is the published version that the snapshot represents or was derived from, and `rows`
    is its row count, if known. `notes` holds metadata that is committed atomically with the data.
    `highest` holds each write's high watermarks (maximum key and change time). They are exact for
    the fully retained writes listed in `whole`, and upper bounds for the others.
    """

    spark: SparkSession
    schema: StructType
    paths: Sequence[str] = ()
    version: int = 0
    rows: int | None = None
    notes: Mapping[str, Any] = field(default_factory=dict)
    highest: Mapping[str, Mapping[str, int | None]] = field(default_factory=dict)
    whole: frozenset[str] = frozenset()

    @cached_property
    def _frame(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *map(filesystem.escape_glob, self.paths)
        )

    def read(self) -> DataFrame:
        """Read the snapshot, listing files only once. Columns missing from older files are null."""
        return self._frame

    def count(self) -> int:
        """Return the row count, scanning the data only if no count was recorded."""
        if self.rows is None:
            return self.read().count() if self.paths else 0
        return self.rows

    def only(self, paths: Iterable[str]) -> "Snapshot":
        """Return a snapshot containing only the given folders."""
        paths = set(paths)
        if paths == set(self.paths):
            return self
        pruned_segments = {
            name for path in set(self.paths) - paths for name in path.split("/")
        }
        return replace(
            self, paths=sorted(paths), rows=None, whole=self.whole - pruned_segments
        )

    def _reaching(self, metric: str, min_value: float) -> set[str]:
        bounds = {
            write: stats.get(metric, math.inf) for write, stats in self.highest.items()
        }
        pruned_writes = {
            write
            for write, bound in bounds.items()
            if bound is None or bound < min_value
        }
        return {
            path for path in self.paths if pruned_writes.isdisjoint(path.split("/"))
        }

    def changed_since(self, timestamp: datetime) -> "Snapshot":
        """Prune folders whose latest change time is known to be before `timestamp`.

        Spark skips Parquet row groups for TIMESTAMP and DATE filters, but not for TIMESTAMP_NTZ.
        """
        return self.only(self._reaching(_CHANGED_AT, _to_epoch_micros(timestamp)))

    def leading(
        self, key: str | None = None, not_after: datetime | None = None
    ) -> "Snapshot":
        """Keep folders that may contain the maximum key or the latest change up to `not_after`."""
        limits = {_CHANGED_AT: _to_epoch_micros(not_after) if not_after else math.inf}
        paths = set()
        for metric, limit in (limits | ({key: math.inf} if key else {})).items():
            exact_maxima = (self.highest[write].get(metric) for write in self.whole)
            candidates = [
                value for value in exact_maxima if value is not None and value <= limit
            ]
            paths |= self._reaching(metric, max(candidates, default=-math.inf))
        return self.only(paths)

    def plus(self, other: "Snapshot", **notes: Any) -> "Snapshot":
        """Return a snapshot with the folders of `other` appended and `notes` merged in."""
        return replace(
            self,
            paths=[*self.paths, *other.paths],
            rows=self.count() + other.count(),
            notes={**self.notes, **notes},
            highest={**self.highest, **other.highest},
            whole=self.whole | other.whole,
        )


@dataclass(frozen=True)
class StagedWrite:
    """Data written under a table's path but not yet committed or visible to readers."""

    snapshot: Snapshot
    set_aside: Snapshot
    folder: filesystem.OwnFolder
    measures: Mapping[str, Any]


def _high_watermark_aggregates(
    rows: DataFrame, key: str | None, predicate: str
) -> dict[str, Column]:
    """Build aggregates for the maximum key and change time, where their types are supported."""
    aggregates = {}
    if key and isinstance(rows.schema[key].dataType, IntegralType):
        aggregates[key] = F.expr(f"max(if({predicate}, `{key}`, NULL))")
    if all((name, "timestamp_ntz") in rows.dtypes for name in (CREATED_AT, UPDATED_AT)):
        changed_at = f"coalesce({UPDATED_AT}, {CREATED_AT})"
        aggregates[_CHANGED_AT] = epoch_micros(
            f"max(if({predicate}, {changed_at}, NULL))"
        )
    return aggregates


def _assign_output_folder(rows: DataFrame, key: str, include_sql: str) -> Column:
    partition_id = spark_partition_id()
    return (
        when(~F.expr(include_sql), _EXCLUDED_FOLDER)
        .when(partition_id < _MAX_TASK_FOLDERS, concat(lit("task-"), partition_id))
        .otherwise(_key_range(rows, key).cast("string"))
    )


class Table:
    """A versioned Parquet table on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = filesystem.qualify_path(spark, path)

    def _version_file(self, version: int) -> str:
        return f"{self.path}/versions/{version:08d}.json"

    def _listing(self, version: int) -> dict:
        return json.loads(filesystem.read_text(self.spark, self._version_file(version)))

    def _absolute(self, paths: Iterable[str]) -> list[str]:
        return [path if ":/" in path else f"{self.path}/{path}" for path in paths]

    def _relative(self, paths: Iterable[str]) -> list[str]:
        return [path.removeprefix(f"{self.path}/") for path in paths]

    def version(self) -> int:
        """Return the latest version number, or 0 if no version has been published."""
        names = filesystem.list_names(self.spark, f"{self.path}/versions")
        versions = [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]
        return max(versions, default=0)

    def exists(self) -> bool:
        """Return whether the table has a published version, even an empty one."""
        return self.version() > 0

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot of a published version, defaulting to the latest."""
        version = version or self.version()
        if not version:
            raise MissingTableError(f"There is no table at {self.path}.")
        manifest = self._listing(version)
        return Snapshot(
            self.spark,
            StructType.fromJson(manifest["schema"]),
            self._absolute(manifest["paths"]),
            version,
            manifest.get("rows"),
            manifest["notes"],
            manifest.get("highest", {}),
            frozenset(manifest.get("whole", ())),
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read a published version. The returned DataFrame is isolated from later writes."""
        return self.snapshot(version).read()

    def note(self, name: str) -> Any:
        """Return a metadata entry of the latest version, or None if it or the table is missing."""
        version = self.version()
        return self._listing(version)["notes"].get(name) if version else None

    def changes(
        self, from_version: int | None, current: Snapshot
    ) -> tuple[Snapshot, Snapshot] | None:
        """Return the rows added and removed by merges between `from_version` and `current`.

        Return None if `from_version` is None or the table was overwritten in between.
        """
        if from_version is None:
            return None
        deltas = [
            self._listing(version + 1).get("delta")
            for version in range(from_version, current.version)
        ]
        if None in deltas:
            return None
        added, removed = (
            [path for delta in deltas for path in delta[side]] for side in (0, 1)
        )
        return current.only(self._absolute(added)), current.only(
            self._absolute(removed)
        )

    def stage(
        self,
        rows: DataFrame,
        key: str | None = None,
        set_aside: str | None = None,
        **aggregates: Column,
    ) -> StagedWrite:
        """Write rows without committing them, computing the named aggregates in the same pass.

        If `key` is given, each file is sorted by key and files with adjacent keys share a folder.
        In that case, rows where the column named by `set_aside` is true go to a separate folder.
        """
        version = self.version()
        folder = filesystem.OwnFolder(
            self.spark, f"{self.path}/data", f"{version + 1:08d}"
        )
        include_sql = f"NOT {set_aside or 'false'}"
        watermark_exprs = _high_watermark_aggregates(rows, key, include_sql)
        aggregates |= {
            f"highest_{name}": expr for name, expr in watermark_exprs.items()
        }
        aggregates |= {
            "written": F.expr("count(*)"),
            "kept": F.expr(f"count(if({include_sql}, 1, NULL))"),
        }
        observation = Observation()
        rows = rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
        paths = {folder.path}
        excluded_paths = {f"{folder.path}/{_KEY_RANGE}={_EXCLUDED_FOLDER}"}
        if key:
            rows = rows.withColumn(
                _KEY_RANGE, _assign_output_folder(rows, key, include_sql)
            )
            rows = rows.drop(set_aside) if set_aside else rows
            sorted_df = rows.sortWithinPartitions(_KEY_RANGE, key)
            sorted_df.write.parquet(folder.path, partitionBy=_KEY_RANGE)
            names = filesystem.list_names(self.spark, folder.path)
            paths = {
                f"{folder.path}/{name}" for name in names if name.startswith(_KEY_RANGE)
            }
            rows = rows.drop(_KEY_RANGE)
        else:
            rows.write.parquet(folder.path)
        metrics = observation.get
        base_snapshot = Snapshot(self.spark, rows.schema, version=version)
        snapshot = replace(
            base_snapshot,
            paths=sorted(paths - excluded_paths),
            rows=metrics["kept"],
            highest={
                folder.name: {
                    name: metrics[f"highest_{name}"] for name in watermark_exprs
                }
            },
            whole=frozenset([folder.name]),
        )
        excluded_snapshot = replace(
            base_snapshot,
            paths=[*paths & excluded_paths],
            rows=metrics["written"] - snapshot.rows,
        )
        return StagedWrite(snapshot, excluded_snapshot, folder, metrics)

    def publish(self, snapshot: Snapshot, delta: ChangeSet | None = None) -> None:
        """Commit a snapshot as the next version, raising `FileExistsError` on a write conflict."""
        path_segments = {name for path in snapshot.paths for name in path.split("/")}
        manifest = {
            "schema": snapshot.schema.jsonValue(),
            "paths": self._relative(snapshot.paths),
            "rows": snapshot.rows,
            "notes": dict(snapshot.notes),
            "highest": {
                name: stats
                for name, stats in snapshot.highest.items()
                if name in path_segments
            },
            "whole": sorted(snapshot.whole & path_segments),
            "delta": delta and [self._relative(paths) for paths in delta],
        }
        manifest_path = self._version_file(snapshot.version + 1)
        filesystem.create_file(
            self.spark, manifest_path, json.dumps(manifest, indent=1).encode()
        )

    def replace(
        self, rows: DataFrame, key: str | None = None, **notes: Any
    ) -> DataFrame:
        """Overwrite the table and read it back. Pass `key` if it will be a merge target."""
        staged = self.stage(rows, key)
        snapshot = replace(staged.snapshot, notes=notes)
        self.publish(snapshot)
        log.info("%s: %d rows stored", staged.folder.path, snapshot.rows)
        return snapshot.read()

    def superseded_folders(self, keep: int) -> list[str]:
        """List data folders referenced only by versions older than the latest `keep` versions."""
        latest_version = self.version()
        expired, retained = set(), set()
        for version in range(1, latest_version + 1):
            manifest = self._listing(version)
            folders = retained if version > latest_version - max(keep, 1) else expired
            folders.update(manifest["paths"], *manifest.get("delta") or ())
        return self._absolute(
            sorted(path for path in expired - retained if path.startswith("data/"))
        )

    def create_if_missing(self, schema: StructType) -> None:
        """Publish an empty first version if the table does not exist."""
        if not self.exists():
            self.publish(Snapshot(self.spark, schema))
