from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest

from forecourt.errors import SettingError
from forecourt.runtime.scratch import checkpoint, create_scratch_folder, temporary_pins
from forecourt.runtime.sizing import fits_broadcast, is_small, checkpoint_for_sizing
from forecourt.runtime.threads import try_map_concurrently, run_concurrently
from tests.support import settings, tuples


def test_checkpoint_writes_to_shared_directory(spark, tmp_path):
    with patch.object(spark.sparkContext, "getCheckpointDir", lambda: str(tmp_path)):
        checkpointed_df = checkpoint(spark.range(3))
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or str(tmp_path)
    assert all(
        shared_dir.removeprefix("file:") in file
        for file in checkpointed_df.inputFiles()
    )
    assert sorted(tuples(checkpointed_df)) == [(0,), (1,), (2,)]


def test_checkpoints_are_deleted_on_scope_exit_unless_retained(spark):
    def checkpoint_exists(df):
        return all(
            Path(file.removeprefix("file://")).exists() for file in df.inputFiles()
        )

    with temporary_pins():
        with temporary_pins() as retain:
            retained_df = retain(checkpoint(spark.range(1)))
            (thread_df,) = run_concurrently(spark, lambda: checkpoint(spark.range(1)))
        assert checkpoint_exists(retained_df) and not checkpoint_exists(thread_df)
    assert not checkpoint_exists(retained_df)


def test_raises_on_cluster_without_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_small_subset_of_large_table_is_broadcastable_after_checkpoint(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        filtered_df = checkpoint(spark.range(100_000)).filter("id % 50000 = 0")
        assert not is_small(filtered_df) and not fits_broadcast(filtered_df)
        assert fits_broadcast(checkpoint_for_sizing(filtered_df))


def test_concurrent_tasks_inherit_local_properties_and_isolate_failures(spark):
    def run_task(name):
        return spark.sparkContext.getLocalProperty("team"), 1 / int(name)

    spark.sparkContext.setLocalProperty("team", "sales")
    futures = try_map_concurrently(spark, run_task, ["0", "1"])
    assert isinstance(futures["0"].exception(), ZeroDivisionError)
    assert futures["1"].result() == ("sales", 1.0)
