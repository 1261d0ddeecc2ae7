"""Upserts and deletes by key that rewrite only the folders that may contain the affected keys."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id, struct
from pyspark.sql.types import DataType, DecimalType, StructType

from forecourt.errors import NullKeyError
from forecourt.operators.copies import ROW_WEIGHT_COL
from forecourt.operators.keys import KeySet
from forecourt.operators.latest import latest_per_key
from forecourt.runtime.filesystem import from_uri
from forecourt.runtime.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    temporary_pins,
)
from forecourt.sources.table import ChangeSet, Snapshot, Table, repartition_by_key_range

# Callback that receives the batch after a merge is fully written but before it becomes visible.
BeforePublish = Callable[[DataFrame], None]


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns by name to match a schema, filling missing columns with null."""
    source_types = {field.name: field.dataType for field in df.schema}

    def conform_column(name: str, target_type: DataType) -> Column | str:
        if source_types.get(name) == target_type:
            return name
        return (
            (col(name) if name in source_types else lit(None))
            .cast(target_type)
            .alias(name)
        )

    return df.select(*(conform_column(field.name, field.dataType) for field in schema))


def _is_read_compatible(stored_type: DataType, target_type: DataType) -> bool:
    if isinstance(stored_type, DecimalType) and isinstance(target_type, DecimalType):
        return (
            target_type.precision - stored_type.precision
            >= target_type.scale - stored_type.scale
            >= 0
        )
    return stored_type.simpleString() == target_type.simpleString()


def _evolve_schema(
    table: Table, snapshot: Snapshot, schema: StructType, key: str
) -> Snapshot:
    """Migrate a snapshot to a new schema.

    Adding, dropping or widening a column only changes metadata. Other type changes rewrite the
    table, as does re-adding a dropped column, whose old values would otherwise reappear.
    """
    stored_types = {field.name: field.dataType for field in snapshot.schema}
    dropped_cols = {
        *snapshot.notes.get("dropped_columns", ()),
        *(set(stored_types) - set(schema.names)),
    }
    if not dropped_cols.isdisjoint(schema.names) or not all(
        _is_read_compatible(
            stored_types.get(field.name, field.dataType), field.dataType
        )
        for field in schema
    ):
        staged = table.stage(conform_to_schema(snapshot.read(), schema), key)
        snapshot, dropped_cols = snapshot.only([]).plus(staged.snapshot), set()
    notes = {**snapshot.notes, "dropped_columns": sorted(dropped_cols)}
    return replace(snapshot, schema=schema, notes=notes)


def prune_folders_by_keys(snapshot: Snapshot, key_set: KeySet) -> Snapshot:
    """Prune a snapshot to the folders that may contain the keys, based on the first key column."""
    files_df = key_set.places_near(
        snapshot.read().select(key_set.first, "_metadata.file_path"), "file_path"
    )
    folders_df = files_df.selectExpr(
        "regexp_replace(file_path, '/[^/]*$', '')"
    ).distinct()
    matched_folders = {from_uri(uri) for (uri,) in folders_df.collect()}
    # The first version of a trial table may list a single file instead of a folder.
    return snapshot.only(
        path
        for path in snapshot.paths
        if {path, path.rpartition("/")[0]} & matched_folders
    )


def read_rows_by_keys(snapshot: Snapshot, keys_df: DataFrame) -> DataFrame:
    """Read the snapshot rows that match the given keys."""
    if not snapshot.paths:
        return snapshot.read()
    key_set = KeySet(keys_df)
    return key_set.rows_in(prune_folders_by_keys(snapshot, key_set).read())


def cluster_by_key(df: DataFrame, key: str) -> DataFrame:
    """Range-partition rows by key so that later merges rewrite few folders."""
    tagged_df = df.withColumn("_origin", spark_partition_id())
    return tagged_df.repartitionByRange(key, "_origin").drop("_origin")


def _restore_key_order(joined_df: DataFrame, key_set: KeySet) -> DataFrame:
    """Recluster rows by key if the join against the key set required a shuffle."""
    return (
        joined_df
        if key_set.fits_broadcast
        else cluster_by_key(joined_df, key_set.first)
    )


def exclude_keys(df: DataFrame, key_set: KeySet) -> DataFrame:
    """Drop the rows that match the key set, keeping the rest clustered by key."""
    return _restore_key_order(key_set.rows_not_in(df), key_set)


def _rewrite_without_keys(
    table: Table, snapshot: Snapshot, key_set: KeySet
) -> tuple[Snapshot, Snapshot]:
    """Rewrite the affected folders without the keys; return the retained and removed snapshots."""
    affected = prune_folders_by_keys(snapshot, key_set)
    if not affected.paths:
        return snapshot, affected
    flagged_df = _restore_key_order(key_set.flag(affected.read(), "_outgoing"), key_set)
    staged = table.stage(flagged_df, key_set.first, set_aside="_outgoing")
    unaffected = snapshot.only(set(snapshot.paths) - set(affected.paths))
    if snapshot.rows is not None:
        unaffected = replace(
            unaffected, rows=snapshot.rows - staged.measures["written"]
        )
    return unaffected.plus(staged.snapshot), staged.set_aside


def upsert(
    table: Table,
    df: DataFrame,
    key_cols: Sequence[str],
    *,
    deletes: DataFrame | None = None,
    notes: Mapping[str, Any] | None = None,
    before_publish: BeforePublish | None = None,
) -> int:
    """Upsert a batch, replacing all existing rows with matching keys, and return its row count.

    The table adopts the batch's schema and is created if missing. The batch is materialized once,
    so concurrent source changes do not affect the merge. An empty batch on its own is a no-op.
    `deletes` holds additional keys to remove, and `notes` metadata to store, in the same commit.
    `before_publish` is called with the batch before the commit, and can abort it by raising.
    """
    current = table.snapshot() if table.exists() else Snapshot(table.spark, df.schema)
    null_key_count = expr(
        f"count_if({' OR '.join(f'`{key}` IS NULL' for key in key_cols)})"
    )
    key_bounds = {
        bound: expr(f"try_cast(string({bound}(`{key_cols[0]}`)) AS LONG)")
        for bound in ("min", "max")
    }
    staged = table.stage(df, key_cols[0], keyless=null_key_count, **key_bounds)
    batch = staged.snapshot
    if staged.measures["keyless"] or not batch.rows:
        staged.folder.remove()
    if staged.measures["keyless"]:
        raise NullKeyError(
            f"{staged.measures['keyless']} rows for {table.path} have a null key."
        )
    schema_unchanged = current.schema.simpleString() == df.schema.simpleString()
    if (
        not batch.rows
        and current.version
        and schema_unchanged
        and deletes is None
        and not notes
    ):
        return 0

    retained = _evolve_schema(table, current, df.schema, key_cols[0])
    removed = current.only([])
    if retained.paths and (batch.rows or deletes is not None):
        with temporary_pins():
            batch_keys_df = batch.read().select(*key_cols)
            if deletes is None:
                keys_to_remove = KeySet(
                    batch_keys_df, span=[staged.measures[bound] for bound in key_bounds]
                )
            else:
                keys_to_remove = KeySet(batch_keys_df.unionByName(deletes))
            retained, removed = _rewrite_without_keys(table, retained, keys_to_remove)
    if before_publish:
        before_publish(batch.read())
    change_set = ChangeSet(batch.paths, removed.paths) if schema_unchanged else None
    table.publish(retained.plus(batch, **(notes or {})), change_set)
    return batch.rows


def drop_stale_rows(
    df: DataFrame,
    snapshot: Snapshot,
    key_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    ties_win: bool,
) -> DataFrame:
    """Keep rows that sort after all stored rows with the same key. Input keys must be unique."""
    if not snapshot.paths:
        return df
    sort_key = struct(*order_cols)
    stored_sort_key = col("_stored")
    existing_df = read_rows_by_keys(snapshot, df.select(*key_cols))
    joined_df = df.join(
        existing_df.groupBy(*key_cols).agg(F.max(sort_key).alias("_stored")),
        list(key_cols),
        "left",
    )
    fresh_df = joined_df.filter(
        stored_sort_key.isNull()
        | (sort_key >= stored_sort_key if ties_win else sort_key > stored_sort_key)
    )
    return cluster_by_key(fresh_df.select(*df.columns), key_cols[0])


def upsert_latest(
    table: Table,
    changes_df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[Column | str],
) -> int:
    """Upsert each key's latest change by `order_cols`, unless a stored row is at least as recent.

    The result is the same regardless of how changes are batched, ordered or replayed. Returns the
    number of changes applied.
    """
    table.create_if_missing(changes_df.schema)
    with temporary_pins():
        latest_df = checkpoint(
            cluster_by_key(
                latest_per_key(changes_df, key_cols, order_cols), key_cols[0]
            )
        )
        fresh_df = drop_stale_rows(
            latest_df, table.snapshot(), key_cols, order_cols, ties_win=False
        )
        return upsert(table, fresh_df, key_cols)


def delete_by_keys(table: Table, keys_df: DataFrame) -> int:
    """Delete all rows that match the keys, and return the number of rows deleted."""
    current = table.snapshot()
    with temporary_pins():
        keys_df, metrics = checkpoint_with_metrics(keys_df, rows=count("*"))
        if not metrics["rows"] or not current.paths:
            return 0
        retained, removed = _rewrite_without_keys(table, current, KeySet(keys_df))
    table.publish(retained, ChangeSet(removed=removed.paths))
    return removed.count()


def append_rows(
    table: Table, df: DataFrame, key: str | None = None, **notes: Any
) -> DataFrame:
    """Append rows to a table, matching columns by name, and return them as read from storage."""
    snapshot = table.snapshot() if table.exists() else Snapshot(table.spark, df.schema)
    staged = table.stage(conform_to_schema(df, snapshot.schema), key)
    batch = staged.snapshot
    if not batch.rows and snapshot.version:
        staged.folder.remove()
        return snapshot.only([]).read()
    table.publish(snapshot.plus(batch, **notes), ChangeSet(added=batch.paths))
    return batch.read()


def insert_if_absent(table: Table, df: DataFrame, key: str) -> DataFrame:
    """Deduplicate and insert rows with new keys. Rows that share a key must be identical."""
    if table.exists():
        keys_df = df.select(key)
        df = KeySet(
            read_rows_by_keys(table.snapshot(), keys_df).select(key)
        ).rows_not_in(df)
    return append_rows(table, repartition_by_key_range(df.distinct(), key), key)


def read_signed_changes(
    table: Table,
    since_version: int | None,
    snapshot: Snapshot,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame | None:
    """Return `Table.changes` as weighted rows: 1 for added rows and -1 for removed rows."""
    changes = table.changes(since_version, snapshot)
    if changes is None:
        return None
    added_df, removed_df = (transform(change.read()) for change in changes)
    return added_df.withColumn(ROW_WEIGHT_COL, lit(1)).unionByName(
        removed_df.withColumn(ROW_WEIGHT_COL, lit(-1))
    )


def read_rows_since(
    table: Table, since_version: int | None, snapshot: Snapshot
) -> DataFrame:
    """Return the net rows added since a version, or all rows if change history is unavailable."""
    changes = table.changes(since_version, snapshot)
    if changes is None:
        return snapshot.read()
    added, removed = changes
    return added.read().exceptAll(removed.read())
