"""Extend known repeated spans with repeats that meet a minimum word count, regardless of byte length.

A *window* is a fixed number of consecutive words, including the whitespace between them. Its anchor
is a minimizer over the words in its first half, and its seed is the half window starting at the
anchor, so identical windows have identical seeds. Consecutive windows that share an anchor form a
*segment* (stored in the `stretches` column).

Windows are compared only if their seed occurs more than once and at least one of its segments is
not a known repeat. Seed hashes are only a prefilter: candidates are compared by SHA-256, like texts.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    expr,
    flatten,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
)
from xxhash import xxh3_64_digest

from forecourt.llm.anchors import find_minimizer_positions
from forecourt.llm.documents import digest, text_bytes, text_or_empty
from forecourt.llm.execution import (
    Batches,
    iter_batch_rows,
    with_join_hint,
    map_batches,
    materialize,
)
from forecourt.runtime.scratch import temporary_pins

SPANS_TYPE = "array<struct<start: int, end: int>>"

_SEGMENT_COLUMNS = "digest binary, seed array<long>, start array<int>, end array<int>"
_WINDOW_COLUMNS = "text_id long, copies long, start int, end int, content binary"
_BATCH_ROWS = 20_000


def _find_word_bounds(text: bytes) -> np.ndarray:
    """Return the start and end byte offsets of words delimited by ASCII whitespace."""
    data = np.frombuffer(b" %b " % text, np.uint8)
    is_whitespace = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    return (
        np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
        .astype(np.int32)
        .reshape(-1, 2)
        .T
    )


def _extract_segments(text: bytes, words: int) -> tuple:
    """Return the seed hashes, start offsets and end offsets of a text's segments."""
    starts, ends = _find_word_bounds(text)
    window_count = len(starts) - words + 1
    half_window = words // 2
    if window_count < 1:
        return [], [], []
    byte_ngrams = np.ndarray(len(text), "<u8", text + bytes(8), strides=(1,))
    window_anchors = find_minimizer_positions(
        byte_ngrams[starts[: window_count + half_window - 1]], half_window
    )
    first_windows = np.flatnonzero(
        np.append(True, window_anchors[1:] != window_anchors[:-1])
    )
    anchors = window_anchors[first_windows]
    last_windows = np.append(first_windows[1:], window_count) - 1
    seed_spans = zip(
        starts[anchors].tolist(), ends[anchors + words - half_window].tolist()
    )
    hashes = [xxh3_64_digest(text[start:end]) for start, end in seed_spans]
    return (
        np.frombuffer(b"".join(hashes), np.int64),
        starts[first_windows],
        ends[last_windows + words - 1],
    )


def _hash_segments(words: int, batches: Batches) -> Iterator[Iterable]:
    for batch in batches:
        yield zip(
            *(
                (key, *_extract_segments(text, words))
                for key, text in iter_batch_rows(batch)
            )
        )


def _iter_windows(text: bytes, segments: list[dict], words: int) -> Iterator[tuple]:
    """Yield the start offset, end offset and SHA-256 digest of each window in the segments."""
    starts, ends = _find_word_bounds(text)
    starts = starts[: 1 - words]
    ends = ends[words - 1 :]
    start_indices = np.searchsorted(starts, [segment["start"] for segment in segments])
    stop_indices = np.searchsorted(
        ends, [segment["end"] for segment in segments], "right"
    )
    for window_slice in map(slice, start_indices.tolist(), stop_indices.tolist()):
        for start, end in zip(
            starts[window_slice].tolist(), ends[window_slice].tolist()
        ):
            yield start, end, sha256(text[start:end]).digest()


def _hash_windows(words: int, batches: Batches) -> Iterator[Iterable]:
    windows = (
        (text_id, copy_count, *window)
        for batch in batches
        for text_id, copy_count, segments, text in iter_batch_rows(batch)
        for window in _iter_windows(text, segments, words)
    )
    while rows := list(islice(windows, _BATCH_ROWS)):
        yield zip(*rows)


def _merge_spans(batches: Batches) -> Iterator[tuple]:
    """Merge overlapping or adjacent spans. Spans must be sorted by start offset."""
    for digests, span_lists in (batch.columns for batch in batches):
        merged_spans = []
        for spans in span_lists:
            starts, ends = (column.to_numpy() for column in spans.values.flatten())
            ends = np.maximum.accumulate(ends)
            has_gap = starts[1:] > ends[:-1]
            starts = starts[np.append(True, has_gap)]
            ends = ends[np.append(has_gap, True)]
            merged_spans.append(list(zip(starts.tolist(), ends.tolist())))
        yield digests, merged_spans


def _find_candidate_segments(
    texts_df: DataFrame, known_repeats_df: DataFrame, words: int
) -> DataFrame:
    """Materialize `digest`, `text_id`, `copies` and candidate segments (`stretches`) per distinct text."""
    hashed_df = map_batches(texts_df, partial(_hash_segments, words), _SEGMENT_COLUMNS)
    with temporary_pins() as keep:
        distinct_df = materialize(
            hashed_df.groupBy(*hashed_df.columns)
            .agg(count("*").alias("copies"))
            .join(with_join_hint(known_repeats_df), "digest", "left")
            .withColumn("text_id", monotonically_increasing_id())
        )
        segments_df = distinct_df.selectExpr(
            "text_id", "copies", "repeats", "inline(arrays_zip(seed, start, end))"
        )
        is_known_repeat = "nvl(exists(repeats, span -> span.start <= start AND end <= span.end), false)"
        candidate_seeds_df = materialize(
            segments_df.groupBy("seed")
            .agg(expr(f"sum(copies) > 1 AND NOT every({is_known_repeat}) AS doubtful"))
            .filter("doubtful")
            .select("seed")
        )
        candidates_df = (
            segments_df.join(with_join_hint(candidate_seeds_df), "seed", "left_semi")
            .groupBy("text_id")
            .agg(collect_list(struct("start", "end")).alias("stretches"))
        )
        return keep(
            materialize(
                candidates_df.join(
                    distinct_df.select("text_id", "digest", "copies"), "text_id"
                )
            )
        )


def add_word_repeats(
    docs: DataFrame, known_repeats_df: DataFrame, words: int
) -> DataFrame:
    """Materialize `digest`, `repeats` and `passages` for each distinct text with at least one passage.

    `known_repeats_df` must be materialized and hold the `digest` and `repeats` of texts with repeats.
    Passages are the maximal byte ranges covered by those repeats or by windows that occur elsewhere.
    """
    if words < 8:
        raise ValueError("Passages must be at least 8 words long.")
    texts_df = docs.filter(octet_length("text") >= 2 * words - 1).select(
        digest(text_or_empty()).alias("digest"), text_bytes().alias("text")
    )
    with temporary_pins() as keep:
        candidates_df = _find_candidate_segments(texts_df, known_repeats_df, words)
        joined_df = texts_df.dropDuplicates(["digest"]).join(
            with_join_hint(candidates_df), "digest"
        )
        candidate_texts_df = joined_df.select("text_id", "copies", "stretches", "text")
        windows_df = materialize(
            map_batches(
                candidate_texts_df, partial(_hash_windows, words), _WINDOW_COLUMNS
            )
        )
        window_counts_df = windows_df.groupBy("content").agg(
            F.sum("copies").alias("copies")
        )
        duplicate_hashes_df = materialize(
            window_counts_df.filter("copies > 1").select("content")
        )
        spans_df = (
            windows_df.join(with_join_hint(duplicate_hashes_df), "content", "left_semi")
            .groupBy("text_id")
            .agg(collect_list(struct("start", "end")).alias("repeats"))
            .join(candidates_df.select("text_id", "digest"), "text_id")
            .select("digest", "repeats")
            .unionByName(known_repeats_df)
            .groupBy("digest")
            .agg(sort_array(flatten(collect_list("repeats"))).alias("spans"))
        )
        passages_df = map_batches(
            spans_df, _merge_spans, f"digest binary, passages {SPANS_TYPE}"
        )
        result_df = passages_df.join(with_join_hint(known_repeats_df), "digest", "left")
        return keep(materialize(result_df.select("digest", "repeats", "passages")))
