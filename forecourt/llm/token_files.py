"""Read and write token ids as binary files of compressed bit or byte planes.

Token ids are ordered by `doc_id` and split into shards at document boundaries. Each shard is split
into fixed-size chunks. A chunk is transposed into planes, least significant first, and each plane
is stored as one zstandard frame with a checksum. All-zero high-order planes are omitted.

    shards/*.bin   concatenated frames
    index/         Parquet, one row per shard: its file, token offset, documents and chunks

Each task attempt writes uniquely named files, and readers use only those listed in the index. The
index is written last, so a lost executor or a failed job never exposes a partial corpus.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, spark_partition_id, xxhash64

from forecourt.llm.documents import text_bytes
from forecourt.llm.encoding import TOKEN_ID, Encoder
from forecourt.llm.execution import Batches, iter_byte_slices, map_batches, materialize
from forecourt.operators.running import (
    partition_into_slices,
    add_running_aggregates,
    total,
)
from forecourt.runtime import filesystem
from forecourt.runtime.scratch import temporary_pins

_SHARD_COLUMNS = """
    part int, number int, file string, plane_bits int, n_tokens long,
    doc_ids array<long>, lengths array<long>,
    chunks array<struct<offset: long, n_tokens: int, frames: array<int>>>
"""
_DOCUMENT_COLUMNS = "doc_id long, start long, n_tokens long, token_ids binary"
_BATCH_TOKENS = 1 << 20


@dataclass(frozen=True)
class ShardLayout:
    """Storage settings for token ids.

    Planes are 1 or 8 bits wide. A shard is closed once it reaches its token or document limit.
    """

    plane_bits: int = 8
    chunk_tokens: int = 1 << 18
    shard_tokens: int = 1 << 26
    shard_documents: int = 1 << 16
    compression_level: int = 1

    def __post_init__(self):
        if self.plane_bits not in (1, 8):
            raise ValueError("A plane has 1 bit or 8 bits of each id.")


def to_planes(ids: np.ndarray, plane_bits: int) -> list[bytes]:
    """Transpose token ids into as many planes as the largest id requires."""
    shifts = range(0, int(ids.max(initial=0)).bit_length(), plane_bits)
    planes = ((ids >> shift).astype(np.uint8) for shift in shifts)
    return [
        (np.packbits(plane & 1) if plane_bits == 1 else plane).tobytes()
        for plane in planes
    ]


def from_planes(planes: Iterable[bytes], plane_bits: int, count: int) -> np.ndarray:
    """Reconstruct `count` token ids from their planes."""
    ids = np.zeros(count, TOKEN_ID)
    for plane_index, plane in enumerate(planes):
        values = np.frombuffer(plane, np.uint8)
        values = np.unpackbits(values, count=count) if plane_bits == 1 else values
        ids |= values.astype(TOKEN_ID) << (plane_index * plane_bits)
    return ids


def _get_shards_uri(spark: SparkSession, folder: str) -> str:
    uri = quote(filesystem.qualify_path(spark, f"{folder}/shards"), ":/@")
    return uri.replace("s3a://", "s3://", 1)


def _write_shard(
    file: pa.NativeFile, documents: Iterator[tuple], layout: ShardLayout
) -> tuple:
    """Write documents until the shard is full. Return its token count, doc ids, lengths and chunks."""
    compressor = zstandard.ZstdCompressor(layout.compression_level, write_checksum=True)
    chunk_bytes = layout.chunk_tokens * TOKEN_ID.itemsize
    token_count, doc_ids, lengths, chunks, buffer = 0, [], [], [], bytearray()

    def write_chunk() -> None:
        ids = np.frombuffer(buffer[:chunk_bytes], TOKEN_ID)
        del buffer[:chunk_bytes]
        frames = [
            compressor.compress(plane) for plane in to_planes(ids, layout.plane_bits)
        ]
        chunks.append((file.tell(), len(ids), [len(frame) for frame in frames]))
        file.write(b"".join(frames))

    for _, doc_id, token_ids in documents:
        doc_ids.append(doc_id)
        lengths.append(len(token_ids) // TOKEN_ID.itemsize)
        token_count += lengths[-1]
        buffer += token_ids
        while len(buffer) >= chunk_bytes:
            write_chunk()
        if token_count >= layout.shard_tokens or len(doc_ids) >= layout.shard_documents:
            break
    if buffer:
        write_chunk()
    return token_count, doc_ids, lengths, chunks


def _write_shards(
    uri: str, encoder: Encoder, end_id: int, layout: ShardLayout, batches: Batches
) -> Iterator[Iterable]:
    def encode_documents() -> Iterator[tuple]:
        for partition_ids, doc_ids, texts in (batch.columns for batch in batches):
            for row_slice in iter_byte_slices(texts):
                columns = (
                    partition_ids[row_slice],
                    doc_ids[row_slice],
                    encoder.encode(texts[row_slice], end_id),
                )
                yield from zip(*(column.to_pylist() for column in columns), strict=True)

    fs, folder = FileSystem.from_uri(uri)
    documents = encode_documents()
    for shard_number, first_document in enumerate(documents):
        partition_id = first_document[0]
        filename = f"{partition_id:06d}-{shard_number:04d}-{uuid4().hex}.bin"
        fs.create_dir(folder)
        with fs.open_output_stream(f"{folder}/{filename}") as file:
            metadata = _write_shard(file, chain([first_document], documents), layout)
        yield [
            [value]
            for value in (
                partition_id,
                shard_number,
                filename,
                layout.plane_bits,
                *metadata,
            )
        ]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    layout: ShardLayout = ShardLayout(),
) -> None:
    """Tokenize each text, append `end_id`, and write the token ids in `doc_id` order.

    A null or empty text produces only `end_id`. Null document ids sort first, and rows with duplicate
    ids are all kept, ordered by text hash. Other columns are ignored, and empty input produces an
    empty index. `folder` must be accessible to both Spark and PyArrow and must not contain an index.
    """
    spark = docs.sparkSession
    if filesystem.exists(spark, f"{folder}/index"):
        raise FileExistsError(f"{folder} already holds token files.")
    sort_columns = "doc_id", "text_hash"
    sorted_df = (
        docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
        .withColumns({"text_hash": xxhash64("text"), "origin": spark_partition_id()})
        .repartitionByRange(*sort_columns, "origin")
        .sortWithinPartitions(*sort_columns)
        .select(spark_partition_id().alias("part"), "doc_id", "text")
    )
    encoder = Encoder(spark, tokenizer_path)
    write_partition = partial(
        _write_shards, _get_shards_uri(spark, folder), encoder, end_id, layout
    )
    with temporary_pins():
        shards_df = materialize(map_batches(sorted_df, write_partition, _SHARD_COLUMNS))
        shard_keys = ["part", "number"]
        sizes_df = partition_into_slices(
            shards_df.select(*shard_keys, "n_tokens"), [], shard_keys
        )
        offsets_df = add_running_aggregates(
            sizes_df, [], shard_keys, {"start": total("n_tokens")}
        )
        index_df = shards_df.join(
            offsets_df.selectExpr(*shard_keys, "coalesce(start, 0) AS start"),
            shard_keys,
        )
        index_df.drop(*shard_keys).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: each shard's `file`, `start`, `n_tokens`, `doc_ids`, `lengths`, `chunks`."""
    return spark.read.parquet(filesystem.escape_glob(f"{folder}/index"))


def _read_chunks(uri: str, shard: dict, chunks: Iterable[dict]) -> Iterator[np.ndarray]:
    fs, folder = FileSystem.from_uri(uri)
    decompressor = zstandard.ZstdDecompressor()
    with fs.open_input_file(f"{folder}/{shard['file']}") as file:
        for chunk in chunks:
            file.seek(chunk["offset"])
            planes = (
                decompressor.decompress(file.read(size)) for size in chunk["frames"]
            )
            yield from_planes(planes, shard["plane_bits"], chunk["n_tokens"])


def _read_shards(uri: str, batches: Batches) -> Iterator[Iterable]:
    for shard in (row.as_py() for batch in batches for row in batch.to_struct_array()):
        chunks = _read_chunks(uri, shard, shard["chunks"])
        rows = []
        start = shard["start"]
        buffer = bytearray()
        for doc_id, length in zip(shard["doc_ids"], shard["lengths"], strict=True):
            byte_count = length * TOKEN_ID.itemsize
            while len(buffer) < byte_count:
                buffer += next(chunks).tobytes()
            rows.append((doc_id, start, length, buffer[:byte_count]))
            del buffer[:byte_count]
            start += length
            if start - rows[0][1] >= _BATCH_TOKENS:
                yield zip(*rows)
                rows = []
        yield zip(*rows)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `token_ids`."""
    index_df = read_index(spark, folder)
    # Each small index row expands into a whole shard, so use one task per shard.
    shards_df = index_df.repartitionByRange(max(index_df.count(), 1), "start")
    return map_batches(
        shards_df,
        partial(_read_shards, _get_shards_uri(spark, folder)),
        _DOCUMENT_COLUMNS,
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> np.ndarray:
    """Read a small range of token ids on the driver, decompressing only the overlapping chunks."""
    overlaps = (col("start") < stop) & (expr("start + n_tokens") > start)
    token_slices = [np.zeros(0, TOKEN_ID)]
    for shard in read_index(spark, folder).filter(overlaps).orderBy("start").collect():
        chunk_start = shard["start"]
        for chunk in shard["chunks"]:
            if chunk_start < stop and chunk_start + chunk["n_tokens"] > start:
                (ids,) = _read_chunks(_get_shards_uri(spark, folder), shard, [chunk])
                token_slices.append(
                    ids[max(start - chunk_start, 0) : stop - chunk_start]
                )
            chunk_start += chunk["n_tokens"]
    return np.concatenate(token_slices)
