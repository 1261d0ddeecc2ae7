import shutil
from datetime import timedelta

import pytest

from forecourt.errors import MissingColumnError, MissingTableError
from forecourt.operators.merge import append_rows, upsert
from forecourt.runtime.frames import create_local_df
from forecourt.sources.files import read_table
from forecourt.sources.published import publish_folder
from forecourt.sources.table import Table
from forecourt.sources.warehouse import Warehouse
from tests.networks import parse_timestamp, clean_network, write_network
from tests.support import assert_same_rows, list_data_files, tuples


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(MissingTableError, match="things"):
        table.read()


def test_replace_supports_self_referencing_query(spark, table):
    original_df = table.replace(spark.range(4))
    table.replace(table.read().filter("id > 1"))
    assert_same_rows(table.read(), [(2,), (3,)])
    assert original_df.count() == table.read(version=1).count() == 4


def test_failed_write_preserves_existing_rows(spark, table):
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="broken row"):
        table.replace(
            spark.range(100).selectExpr("if(id < 99, id, raise_error('broken row')) id")
        )
    assert_same_rows(table.read(), [(0,), (1,)])


def test_publish_rejects_concurrent_write(spark, table):
    first_write = table.stage(spark.range(1))
    second_write = table.stage(spark.range(2))
    table.publish(first_write.snapshot)
    with pytest.raises(FileExistsError):
        table.publish(second_write.snapshot)
    assert table.read().count() == 1


def test_table_supports_special_characters_in_path_and_relocation(
    spark, tmp_path, large_scale
):
    table = Table(spark, str(tmp_path / "a b%20[c]"))
    table.replace(spark.range(0, 40_000, 10_000, numPartitions=4))
    upsert(table, spark.range(2), ["id"])
    shutil.copytree(tmp_path / "a b%20[c]", tmp_path / "copy")
    copied_df = Table(spark, str(tmp_path / "copy")).read()
    assert_same_rows(copied_df, zip([0, 1, 10_000, 20_000, 30_000]))
    assert all("/copy/" in file for file in copied_df.inputFiles())


def test_seed_reuses_source_files_only_for_temporary_warehouse(
    spark, warehouse, tmp_path
):
    data_dir = write_network(tmp_path / "data", clean_network())
    source_files = read_table(spark, data_dir, "vendas").inputFiles()
    assert (
        Warehouse(spark).seed(data_dir, ["vendas"]).read("vendas").inputFiles()
        == source_files
    )
    assert (
        warehouse.seed(data_dir, ["vendas"]).read("vendas").inputFiles() != source_files
    )
    assert_same_rows(
        read_table(spark, warehouse.root, "vendas"), clean_network()["vendas"]
    )


def test_seed_preserves_partition_columns(spark, tmp_path):
    df = spark.range(4).selectExpr("id", "int(id % 2) AS half")
    df.write.partitionBy("half").parquet(str(tmp_path / "things.parquet"))
    assert_same_rows(
        Warehouse(spark).seed(str(tmp_path), ["things"]).read("things"), df
    )


def test_reading_landing_table_with_missing_columns_raises(spark, tmp_path):
    spark.range(1).toDF("id_estados").write.parquet(str(tmp_path / "estados.parquet"))
    with pytest.raises(MissingColumnError, match="estado, sigla"):
        read_table(spark, str(tmp_path), "estados")


def test_snapshot_prunes_folders_by_change_timestamp(spark, table):
    cutoff = parse_timestamp("2024-03-10 02:30:00.500000")
    delta = timedelta(microseconds=1)
    timestamps = [
        (cutoff - delta, None),
        (None, None),
        (cutoff, None),
        (parse_timestamp("1969-01-01"), cutoff + delta),
    ]
    schema = "id int, data_inclusao timestamp_ntz, data_atualizacao timestamp_ntz"
    for row_id, pair in enumerate(timestamps):
        append_rows(table, create_local_df(spark, [(row_id, *pair)], schema))

    def read_ids(snapshot):
        return sorted(row[0] for row in tuples(snapshot.read()))

    assert read_ids(table.snapshot().changed_since(cutoff)) == [2, 3]
    assert read_ids(table.snapshot().leading()) == [3]
    assert read_ids(table.snapshot().leading(not_after=cutoff)) == [2, 3]
    upsert(table, create_local_df(spark, [(3, None, None)], schema), ["id"])
    assert read_ids(table.snapshot().leading()) == [2]


def test_excess_files_are_grouped_into_folders_by_key_regardless_of_order(spark, table):
    ids_df = spark.range(120, numPartitions=120).selectExpr(
        "id % 4 * 5000000 + id * 64 AS id"
    )
    table.replace(ids_df, "id")
    before = table.snapshot()
    upsert(table, spark.range(6400, 6401), ["id"])
    assert len(before.paths) == 64 + 4 and table.read().count() == 120
    assert (
        len(list_data_files(before) - list_data_files(table.snapshot()))
        == (120 - 64) / 4
    )


def test_superseded_folders_exclude_retained_versions(spark, table):
    for size in (1, 2, 3):
        table.replace(spark.range(size))
    append_rows(table, spark.range(1))
    table.stage(spark.range(4))
    assert table.superseded_folders(keep=3) == table.snapshot(1).paths
    assert (
        table.superseded_folders(keep=1)
        == table.snapshot(1).paths + table.snapshot(2).paths
    )


def test_failed_publish_preserves_existing_output(spark, tmp_path):
    path = str(tmp_path / "things")
    publish_folder(spark.range(2), path)
    failing_df = spark.range(100).selectExpr(
        "if(id < 99, id, raise_error('broken row')) id"
    )
    with pytest.raises(Exception, match="broken row"):
        publish_folder(failing_df, path)
    assert_same_rows(spark.read.parquet(path), [(0,), (1,)])


def test_publish_archives_externally_written_output(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "things"))
    assert publish_folder(spark.range(2), str(tmp_path / "things")).count() == 2
    (archived_dir,) = (tmp_path / "_editions").iterdir()
    assert spark.read.parquet(str(archived_dir)).count() == 5
