"""How the corpus operators store their steps, join results back and run Python in tasks."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from io import BytesIO
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.runtime import filesystem
from forecourt.runtime.scratch import checkpoint, create_scratch_folder
from forecourt.runtime.sizing import get_broadcast_threshold, fits_broadcast

Batches = Iterator[pa.RecordBatch]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SLICE_BYTES = 2 << 20
_ROW_BYTES = 256
_PACKAGE = Path(__file__).parents[1]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have each write in the block free the shuffle files that led up to it.

    Spark would keep those until a garbage collection, so the steps of a long job would pile up.
    """
    before = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, before)


def materialize(rows: DataFrame) -> DataFrame:
    """Pin rows in the shared scratch folder, and free the shuffle files that led up to them."""
    with freeing_shuffles(rows.sparkSession):
        return checkpoint(rows, compression="zstd")


def write_parquet_atomically(rows: DataFrame, parent: str, name: str) -> None:
    """Write rows as a new Parquet folder that appears complete or not at all.

    Unlike appending, this is safe while other jobs write into the same parent.
    """
    spark = rows.sparkSession
    # Readers of Parquet pass over folders whose names start with an underscore.
    draft = filesystem.OwnFolder(spark, parent, "_draft")
    try:
        rows.write.parquet(draft.path)
        filesystem.move(spark, draft.path, f"{parent}/{name}")
    finally:
        draft.remove()


def get_unused_column_name(rows: DataFrame, name: str) -> str:
    """Return a name for a working column that none of the rows' own columns has."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name = f"_{name}"
    return name


def with_join_hint(stored: DataFrame) -> DataFrame:
    """Have stored rows broadcast if their size and their number allow it, and shuffled otherwise.

    Spark alone would go by the size of the files, which can be a hundredth of that in memory.
    """
    if fits_broadcast(
        stored
    ) and stored.count() * _ROW_BYTES <= get_broadcast_threshold(stored):
        return broadcast(stored)
    return stored.hint("merge")


def attach(
    rows: DataFrame, key: Column, facts: DataFrame, how: str = "left"
) -> DataFrame:
    """Give each row the facts of its key, replacing any columns of the same names.

    The facts are stored, and their first column holds each key once. If they have to be shuffled,
    nothing stands between the shuffles and the join, so adaptive execution splits any hot key.
    """
    key_name = get_unused_column_name(rows, "_key")
    facts_name = get_unused_column_name(rows, "_facts")
    first, *others = facts.columns
    packed = facts.select(col(first).alias(key_name), struct(*others).alias(facts_name))
    joined = rows.withColumn(key_name, key).join(with_join_hint(packed), key_name, how)
    unpacked = joined.withColumns({name: col(facts_name)[name] for name in others})
    return unpacked.drop(key_name, facts_name)


def _ship_package(spark: SparkSession) -> None:
    """Send the library's source to the executors, unless it came as an archive that they have."""
    context = spark.sparkContext
    if context in _shipped_contexts or not _PACKAGE.is_dir():
        return
    content = BytesIO()
    with ZipFile(content, "w") as archive:
        for file in _PACKAGE.rglob("*.py"):
            archive.writestr(
                file.relative_to(_PACKAGE.parent).as_posix(), file.read_bytes()
            )
    path = f"{create_scratch_folder(spark)}/{_PACKAGE.name}-{uuid4().hex}.zip"
    filesystem.create_file(spark, path, content.getvalue())
    context.addPyFile(filesystem.qualify_path(spark, path))
    _shipped_contexts.add(context)


def map_batches(
    rows: DataFrame, work: Callable[[Batches], Iterable[Iterable]], ddl: str
) -> DataFrame:
    """Run `work` on each partition's Arrow batches. It yields the columns of each new batch."""
    _ship_package(rows.sparkSession)
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Batches) -> Batches:
        for columns in map(list, work(batches)):
            if columns:
                yield pa.record_batch(columns, schema=arrow_schema)
        # The worker lives on through steps in which the JVM needs the executor's memory.
        pa.default_memory_pool().release_unused()

    # Plans then show which work this is.
    run.__name__ = getattr(work, "func", work).__name__
    return rows.mapInArrow(run, schema)


def map_cogroups(
    ones: GroupedData,
    others: GroupedData,
    work: Callable[[pa.Table, pa.Table], list[pa.Table]],
    ddl: str,
) -> DataFrame:
    """Run `work` on the two groups of each key, which must be of bounded size."""
    _ship_package(ones.session)
    schema = StructType.fromDDL(ddl)
    nothing = to_arrow_schema(schema).empty_table()

    def run(one: pa.Table, other: pa.Table) -> pa.Table:
        return pa.concat_tables(work(one, other) or [nothing])

    return ones.cogroup(others).applyInArrow(run, schema)


def make_arrow_udf(
    spark: SparkSession, work: Callable[..., pa.Array], returns: str
) -> Callable:
    """Make a column function of one that maps Arrow arrays to an array of the same length."""
    _ship_package(spark)
    return arrow_udf(work, returns)


def iter_byte_slices(values: pa.Array) -> Iterator[slice]:
    """Cut an array of byte strings into runs of a few megabytes, or of a single longer value."""
    ends = np.cumsum(pc.binary_length(values).fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(values):
        room = _SLICE_BYTES + (ends[start - 1] if start else 0)
        stop = max(int(np.searchsorted(ends, room, "right")), start + 1)
        yield slice(start, stop)
        start = stop


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """View byte strings without nulls as one run of bytes, and the offsets that bound each."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """View an array's bytes as the strings between the offsets, the reverse of `flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_batch_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Go through the rows of a batch as tuples of Python values."""
    return zip(*(column.to_pylist() for column in batch.columns), strict=True)
