"""Plain Parquet output at stable paths, for tools that cannot read versioned tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from forecourt.runtime import filesystem


def publish_folder(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a folder with `df` and return a DataFrame that reads the published files.

    The output is staged in a sibling `_editions` folder and swapped in with two renames once
    complete, so a failed write leaves the previous version readable. The previous version is then
    deleted if this application wrote it. Otherwise it stays in `_editions` for its owner to delete.
    """
    spark = df.sparkSession
    parent, _, name = filesystem.qualify_path(spark, path).rpartition("/")
    staging = filesystem.OwnFolder(spark, f"{parent}/_editions", name)
    backup = filesystem.OwnFolder(spark, f"{parent}/_editions", f"{name}-retired")
    # Parquet readers ignore files whose names start with an underscore.
    owner_marker = f"_written_by_{spark.sparkContext.applicationId}"
    try:
        df.write.parquet(staging.path, partitionBy=list(partition_by))
        filesystem.create_file(spark, f"{staging.path}/{owner_marker}", b"")
        if filesystem.exists(spark, path):
            filesystem.move(spark, path, backup.path)
        filesystem.move(spark, staging.path, path)
    except BaseException:
        if filesystem.exists(spark, backup.path) and not filesystem.exists(spark, path):
            filesystem.move(spark, backup.path, path)
        staging.remove()
        raise
    if filesystem.exists(spark, f"{backup.path}/{owner_marker}"):
        backup.remove()
    return spark.read.schema(df.schema).parquet(filesystem.escape_glob(path))
