"""Checkpoints for intermediate results, written to shared storage to survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from forecourt.errors import SettingError
from forecourt.runtime.filesystem import OwnFolder, escape_glob

_checkpoint_folders: WeakKeyDictionary[DataFrame, OwnFolder] = WeakKeyDictionary()
_scoped_folders: ContextVar[set[OwnFolder] | None] = ContextVar(
    "temporary_pins", default=None
)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise SettingError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return f"file:{tempfile.gettempdir()}"


def _create_managed_folder(spark: SparkSession) -> OwnFolder:
    folder = OwnFolder(spark, _get_scratch_root(spark), "forecourt")
    folder.remove_at_exit()
    return folder


def _register_cleanup(scope: set[OwnFolder] | None, folder: OwnFolder) -> None:
    if scope is not None:
        scope.add(folder)


def create_scratch_folder(spark: SparkSession) -> str:
    """Make a folder under `spark.checkpoint.dir` that lasts until the application ends.

    Only a session in a single process may leave that unset; it gets the system's temporary folder.
    """
    return _create_managed_folder(spark).path


def checkpoint(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize a DataFrame as scratch Parquet to truncate its lineage and determine its size."""
    spark = rows.sparkSession
    folder = _create_managed_folder(spark)
    _register_cleanup(_scoped_folders.get(), folder)
    path = f"{folder.path}/rows"
    rows.write.parquet(path, compression=compression)
    checkpointed_df = spark.read.schema(rows.schema).parquet(escape_glob(path))
    _checkpoint_folders[checkpointed_df] = folder
    return checkpointed_df


def checkpoint_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and compute the named aggregates in the same pass."""
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return checkpoint(rows.observe(observation, *metric_exprs)), observation.get


def release_checkpoints(*checkpointed_dfs: DataFrame) -> None:
    """Delete the files of DataFrames returned by `checkpoint`. They must not be read afterwards."""
    for df in checkpointed_dfs:
        _checkpoint_folders.pop(df).remove()


@contextmanager
def temporary_pins() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete this scope's checkpoints on exit, except those passed to the yielded function."""
    outer_scope = _scoped_folders.get()
    current_scope = set()

    def retain_checkpoint(checkpointed_df: DataFrame) -> DataFrame:
        current_scope.remove(_checkpoint_folders[checkpointed_df])
        _register_cleanup(outer_scope, _checkpoint_folders[checkpointed_df])
        return checkpointed_df

    token = _scoped_folders.set(current_scope)
    try:
        yield retain_checkpoint
    finally:
        _scoped_folders.reset(token)
        for folder in current_scope:
            folder.remove()
