"""Small-file utilities built on the Hadoop FileSystem API, supporting any path Spark can read."""

import re
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def from_uri(uri: str) -> str:
    """Convert a file URI reported by Spark to the format returned by `qualify_path`."""
    return unquote(uri).replace(":///", ":/", 1)


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_unpartitioned(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a file, or a folder without `column=value` partitions."""
    fs, partition_glob = _resolve_hadoop_path(spark, f"{escape_glob(path)}/*=*")
    return exists(spark, path) and not fs.globStatus(partition_glob)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically, raising `FileExistsError` rather than overwriting."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or folder, raising `FileExistsError` if the destination exists."""
    fs, source = _resolve_hadoop_path(spark, path)
    _, destination = _resolve_hadoop_path(spark, new_path)
    fs.mkdirs(destination.getParent())
    if fs.exists(destination) or not fs.rename(source, destination):
        raise FileExistsError(new_path)


class OwnFolder:
    """A new, uniquely named folder. The library never deletes anything outside these folders."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        self._filesystem, self._location = _resolve_hadoop_path(spark, self.path)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._filesystem.delete(self._location, True)
        self._filesystem.cancelDeleteOnExit(self._location)

    def remove_at_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        self._filesystem.mkdirs(self._location)
        self._filesystem.deleteOnExit(self._location)
