"""Pack documents into training sequences, splitting only those that exceed the sequence capacity.

Pieces of equal length are interchangeable, so a single plan for the whole corpus is computed from a
length histogram (see `forecourt.llm.packing_plan`). Spark then numbers the pieces of each length,
and a range join maps each number to its sequence and offset.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from forecourt.llm.documents import text_bytes
from forecourt.llm.encoding import TOKEN_ID, Encoder
from forecourt.llm.execution import (
    Batches,
    iter_byte_slices,
    unflatten_bytes,
    flatten_bytes,
    map_batches,
    materialize,
)
from forecourt.llm.packing_plan import BinGroup, plan_bins
from forecourt.runtime.frames import create_local_df
from forecourt.runtime.sizing import get_shuffle_partitions

_BUCKETS_PER_PARTITION = 4
_PIECE_COLUMNS = "doc_id long, piece int, start long, length long, token_ids binary"
_SLOT_COLUMNS = (
    "length long, first long, stop long, times long, sequence long, offset long"
)


def _split_batches_into_pieces(
    encoder: Encoder, end_id: int, capacity: int, batches: Batches
) -> Iterator[tuple]:
    for doc_ids, texts in (batch.columns for batch in batches):
        for chunk in iter_byte_slices(texts):
            token_bytes, doc_offsets = flatten_bytes(
                encoder.encode(texts[chunk], end_id)
            )
            token_counts = np.diff(doc_offsets) // TOKEN_ID.itemsize
            piece_counts = -(-token_counts // capacity)
            doc_idx = np.repeat(np.arange(len(token_counts)), piece_counts)
            piece_idx = (
                np.arange(len(doc_idx))
                - (np.cumsum(piece_counts) - piece_counts)[doc_idx]
            )
            stops = (
                token_counts[doc_idx]
                - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
            )
            starts = np.maximum(stops - capacity, 0)
            piece_offsets = np.append(
                doc_offsets[doc_idx] + starts * TOKEN_ID.itemsize, doc_offsets[-1]
            )
            yield doc_ids[chunk].take(
                doc_idx
            ), piece_idx, starts, stops - starts, unflatten_bytes(
                token_bytes, piece_offsets
            )


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize documents and return `doc_id`, `piece`, `start`, `length` and `token_ids` per piece.

    `end_id` is appended to each document, so a null or empty text yields a piece of length 1. Only
    documents longer than `capacity` are split: the first piece holds the remainder and the rest are
    full. Every row is a document, even if its id is null or duplicated. Other columns are ignored.
    """
    split_fn = partial(
        _split_batches_into_pieces,
        Encoder(docs.sparkSession, tokenizer_path),
        end_id,
        capacity,
    )
    texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    return map_batches(texts, split_fn, _PIECE_COLUMNS)


def _iter_slots(plan: list[BinGroup]) -> Iterator[tuple]:
    """Yield one slot per bin group and length, assigning it a contiguous range of piece numbers."""
    assigned_counts, sequence_id = Counter(), 0
    for group in plan:
        offset = 0
        for length, per_bin in group.contents:
            first = assigned_counts[length]
            assigned_counts[length] += group.count * per_bin
            yield length, first, assigned_counts[length], per_bin, sequence_id, offset
            offset += length * per_bin
        sequence_id += group.count


def _number_pieces(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a zero-based `number` to the materialized pieces of each length.

    To avoid skew, frequent lengths are salted across similarly sized buckets (the `lane` column).
    There are at most a few buckets per partition plus one per length.
    """
    bucket_size = 1 + sum(histogram.values()) // (
        _BUCKETS_PER_PARTITION * get_shuffle_partitions(pieces)
    )
    lengths = range(max(histogram, default=0) + 1)
    bucket_counts = ", ".join(
        str(1 + histogram.get(length, 0) // bucket_size) for length in lengths
    )
    salted = pieces.withColumn(
        "lane", expr(f"pmod(xxhash64(serial), array({bucket_counts})[length])")
    )
    running_counts, bucket_offsets = Counter(), []
    for length, bucket, count in sorted(
        salted.groupBy("length", "lane").count().collect()
    ):
        bucket_offsets.append((length, bucket, running_counts[length]))
        running_counts[length] += count
    bucket_offsets = create_local_df(
        pieces.sparkSession, bucket_offsets, "length long, lane long, before long"
    )
    bucket_row_number = row_number().over(
        Window.partitionBy("length", "lane").orderBy("serial")
    )
    with_offsets = salted.join(broadcast(bucket_offsets), ["length", "lane"])
    return with_offsets.withColumn("number", col("before") + bucket_row_number - 1)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `length` between 1 and `capacity`.

    Sequences are numbered from 0 and filled contiguously from offset 0. Duplicate rows are packed
    separately, empty input returns no rows, and existing columns with either name are overwritten.
    Raises `ValueError` if any length is null or out of range.
    """
    # Materialize the generated ids with the pieces so that they are stable across task retries.
    materialized = materialize(
        pieces.select(
            struct("*").alias("row"),
            when(col("length").between(1, capacity), col("length")).alias("length"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    histogram = dict(materialized.groupBy("length").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}."
        )

    # Each length adds at most a few bin groups, so the capacity bounds the size of the slot table.
    slots = create_local_df(
        pieces.sparkSession, _iter_slots(plan_bins(histogram, capacity)), _SLOT_COLUMNS
    )
    with_slots = (
        _number_pieces(materialized, histogram)
        .join(broadcast(slots), "length")
        .filter("first <= number AND number < stop")
    )
    row = (
        col("row")
        .withField("sequence_id", expr("sequence + (number - first) DIV times"))
        .withField("offset", expr("offset + (number - first) % times * length"))
    )
    return with_slots.select(row.alias("row")).select("row.*")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per `sequence_id`, with its `token_ids` and `pieces`.

    `pieces` records where each document starts, for masking cross-document attention.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "piece", "token_ids"))
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            expr(
                "aggregate(parts, X'', (ids, part) -> ids || part.token_ids) AS token_ids"
            ),
            transform("parts", lambda part: part.dropFields("token_ids")).alias(
                "pieces"
            ),
        )
    )
