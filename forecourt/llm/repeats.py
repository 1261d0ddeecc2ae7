"""Exact substring deduplication using a sparse suffix array built by prefix doubling.

The suffixes at a text's anchors (see `forecourt.llm.anchors`) are first ranked by their seeds. Each
pass then pairs a suffix's rank with that of the suffix at twice the previous offset, sorts the
pairs and reranks them. A suffix is discarded as soon as its rank is unique, as in Dementiev et al.,
"Better External Memory Suffix Array Construction" (2008), and is finished once its rank covers its
whole core. The flanks of matching cores then determine the exact boundaries of each repeat.

Duplicate texts are marked as fully repeated and processed only once. Seed hashes are used only to
prune suffixes: passages from different texts are compared byte for byte.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    monotonically_increasing_id,
    octet_length,
    size,
    sort_array,
    when,
)

from forecourt.llm.anchors import AnchorSampler
from forecourt.llm.documents import digest, text_bytes, text_or_empty, replace_text
from forecourt.llm.execution import (
    Batches,
    make_arrow_udf,
    attach,
    iter_batch_rows,
    map_batches,
    materialize,
    get_unused_column_name,
)
from forecourt.llm.flanks import find_unique_windows, window_starts
from forecourt.llm.word_repeats import SPANS_TYPE, add_word_repeats
from forecourt.runtime.frames import union_all
from forecourt.runtime.scratch import release_checkpoints, temporary_pins

_SUFFIX_COLUMNS = """
    text_id long, anchor int, seed binary, steps array<int>, before binary, after binary, width int
"""
_TEXT_COLUMNS = "digest binary, size int, hashes array<long>"
_POSITION_COLUMNS = ["text_id", "anchor"]
_BATCH_ROWS = 20_000
_MAX_PASSES = 32


@dataclass(frozen=True)
class RepeatLimit:
    """The maximum size of a repeated span to retain, such as a quotation. Both limits must be met.

    The byte limit handles writing systems that do not separate words with whitespace.
    """

    most_words: int = 0
    most_bytes: int = 0

    def covers(self, passage: bytes) -> bool:
        """Return whether a passage is within both limits, counting partial words at either end."""
        return (
            len(passage) <= self.most_bytes and len(passage.split()) <= self.most_words
        )


def _hash_seeds(sampling: AnchorSampler, batches: Batches) -> Iterator[tuple]:
    for digests, texts in (batch.columns for batch in batches):
        hashes = [sampling.seed_hashes(text.as_py()) for text in texts]
        yield digests, pc.binary_length(texts), hashes


def _extract_suffix_batches(
    sampling: AnchorSampler, batches: Batches
) -> Iterator[Iterable]:
    suffixes = (
        (text_id, *suffix)
        for batch in batches
        for text_id, seed_indices, text in iter_batch_rows(batch)
        for suffix in sampling.describe(text, seed_indices)
    )
    while rows := list(islice(suffixes, _BATCH_ROWS)):
        yield zip(*rows)


def _deduplicate_texts(texts: DataFrame, sampling: AnchorSampler) -> DataFrame:
    """Materialize each distinct text's `digest`, `size`, `copies`, seed `hashes` and `text_id`."""
    hashed = map_batches(texts, partial(_hash_seeds, sampling), _TEXT_COLUMNS)
    distinct_texts = hashed.groupBy(*hashed.columns).agg(count("*").alias("copies"))
    return materialize(
        distinct_texts.withColumn("text_id", monotonically_increasing_id())
    )


def _find_candidate_suffixes(
    texts: DataFrame, distinct_texts: DataFrame, sampling: AnchorSampler
) -> DataFrame:
    """Materialize suffixes whose seed hash is not unique, with the bytes needed to rank them."""
    with temporary_pins() as keep:
        seeds = distinct_texts.selectExpr(
            "text_id", "posexplode(hashes) AS (number, hash)"
        )
        duplicate_hashes = materialize(
            seeds.groupBy("hash").count().filter("count > 1").select("hash")
        )
        candidate_seeds = materialize(
            seeds.join(duplicate_hashes, "hash", "left_semi")
            .groupBy("text_id")
            .agg(sort_array(collect_list("number")).alias("numbers"))
            .join(distinct_texts.select("text_id", "digest"), "text_id")
        )
        joined = texts.dropDuplicates(["digest"]).join(candidate_seeds, "digest")
        candidate_texts = joined.select("text_id", "numbers", "text")
        extract_fn = partial(_extract_suffix_batches, sampling)
        return keep(
            materialize(map_batches(candidate_texts, extract_fn, _SUFFIX_COLUMNS))
        )


def _rerank_suffixes(suffixes: DataFrame, key: list[str]) -> DataFrame:
    """Rank suffixes by `key`, dropping those whose key is unique.

    Keys are aggregated before sorting, so even a very frequent passage is sorted only once.
    """
    sorted_keys = (
        suffixes.groupBy(*key).count().filter("count > 1").select(*key).orderBy(*key)
    )
    ranks = materialize(sorted_keys.withColumn("rank", monotonically_increasing_id()))
    ranked = materialize(
        suffixes.join(ranks, key).select(*_POSITION_COLUMNS, "steps", "rank")
    )
    release_checkpoints(ranks)
    return ranked


def _find_repeated_cores(suffixes: DataFrame) -> DataFrame:
    """Return `text_id`, `anchor` and a `core` id for each suffix whose core is not unique."""
    ranked = _rerank_suffixes(suffixes, ["seed"])
    cores = []
    for level in range(_MAX_PASSES):
        finished = ranked.filter(f"size(steps) = {level}")
        cores.append(
            finished.selectExpr(
                *_POSITION_COLUMNS, f"rank * {_MAX_PASSES} + {level} AS core"
            )
        )
        active = ranked.filter(f"size(steps) > {level}")
        if active.isEmpty():
            break
        step = col("steps")[level]
        heads = active.withColumns({"step": step, "target": col("anchor") + step})
        tails = ranked.selectExpr("text_id", "anchor AS target", "rank AS tail")
        # A suffix whose tail was discarded is also unique, so the inner join can drop it.
        pairs = heads.withColumnRenamed("rank", "head").join(
            tails, ["text_id", "target"]
        )
        ranked = _rerank_suffixes(pairs, ["head", "step", "tail"])
    return union_all(cores)


def _boundaries_to_spans(length: int, batches: Batches) -> Iterator[tuple]:
    """Convert sorted boundaries of the ranges where repeated windows start into merged spans."""
    for text_ids, boundaries in (batch.columns for batch in batches):
        spans = []
        for offsets in boundaries:
            range_starts, range_stops = offsets.values.to_numpy().reshape(-1, 2).T
            ends = range_stops - 1 + length
            has_gap = range_starts[1:] > ends[:-1]
            starts = range_starts[np.append(True, has_gap)]
            ends = ends[np.append(has_gap, True)]
            spans.append(list(zip(starts.tolist(), ends.tolist())))
        yield text_ids, spans


def _find_spans_by_digest(docs: DataFrame, length: int, slice_rows: int) -> DataFrame:
    """Materialize the `digest` and `repeats` of each distinct text that contains repeats."""
    sampling = AnchorSampler(length)
    texts = docs.filter(octet_length("text") >= length).select(
        digest(text_or_empty()).alias("digest"), text_bytes().alias("text")
    )
    with temporary_pins() as keep:
        distinct_texts = _deduplicate_texts(texts, sampling)
        suffixes = _find_candidate_suffixes(texts, distinct_texts, sampling)
        candidate_flanks = suffixes.filter("width IS NOT NULL").drop("seed", "steps")
        flanks = materialize(
            candidate_flanks.join(_find_repeated_cores(suffixes), _POSITION_COLUMNS)
        )
        release_checkpoints(suffixes)
        # Unique window ranges are nested in the candidate ranges, so shared boundaries cancel out.
        boundaries = (
            window_starts(flanks)
            .unionByName(find_unique_windows(flanks, slice_rows))
            .selectExpr("text_id", "explode(array(first, stop)) AS place")
            .groupBy("text_id", "place")
            .count()
            .filter("count % 2 = 1")
            .groupBy("text_id")
            .agg(sort_array(collect_list("place")).alias("switches"))
        )
        spans = map_batches(
            boundaries,
            partial(_boundaries_to_spans, length),
            f"text_id long, repeats {SPANS_TYPE}",
        )
        repeats_expr = (
            "if(copies > 1, array(struct(0 AS start, size AS end)), repeats) AS repeats"
        )
        spans_by_digest = distinct_texts.join(spans, "text_id", "left").selectExpr(
            "digest", repeats_expr
        )
        return keep(materialize(spans_by_digest.dropna()))


def find_repeats(
    docs: DataFrame, length: int = 400, slice_rows: int = 2000
) -> DataFrame:
    """Add `repeats`: the maximal spans covered by `length`-byte substrings that occur elsewhere.

    Each span has `start` and `end` offsets into the UTF-8 bytes of the text. All occurrences count,
    including overlapping ones within a text, and matches never cross text boundaries. Each row is a
    separate text, so duplicate rows are fully repeated. Null texts and texts shorter than `length`
    have no repeats, and long texts are not truncated. Ids are ignored, an existing `repeats` column
    is overwritten, and empty input returns no rows. `slice_rows` bounds per-task memory and does
    not affect the result.
    """
    with_spans = attach(
        docs, digest(text_or_empty()), _find_spans_by_digest(docs, length, slice_rows)
    )
    return with_spans.withColumn("repeats", coalesce("repeats", array()))


def find_passages(
    docs: DataFrame, length: int = 400, min_words: int = 51, slice_rows: int = 2000
) -> DataFrame:
    """Add `repeats` as in `find_repeats`, and `passages`, which also cover repeated word n-grams.

    Passages are the maximal byte spans covered by `repeats` or by `min_words` consecutive whole
    words that occur elsewhere with identical whitespace. Words are delimited by ASCII whitespace.
    Rows are handled as in `find_repeats`, and an existing `passages` column is overwritten.
    """
    with temporary_pins() as keep:
        spans = keep(
            add_word_repeats(
                docs, _find_spans_by_digest(docs, length, slice_rows), min_words
            )
        )
    with_spans = attach(docs, digest(text_or_empty()), spans)
    return with_spans.withColumns(
        {name: coalesce(name, array()) for name in spans.columns[1:]}
    )


def _iter_bytes_outside_spans(text: bytes, spans: list[dict]) -> Iterator[bytes]:
    start = 0
    for span in spans:
        yield text[start : span["start"]]
        start = span["end"]
    yield text[start:]


def _remove_byte_spans(text: bytes, spans: list[dict]) -> bytes:
    return b"".join(_iter_bytes_outside_spans(text, spans))


def _remove_character_spans(
    allowance: RepeatLimit, text: bytes, spans: list[dict]
) -> bytes | None:
    """Remove spans that exceed `allowance` and any characters they split; return None if none do."""
    spans = [
        span
        for span in spans
        if not allowance.covers(text[span["start"] : span["end"]])
    ]
    if not spans:
        return None
    return "".join(
        part.decode(errors="ignore") for part in _iter_bytes_outside_spans(text, spans)
    ).encode()


def _apply_span_removal(
    spark: SparkSession, spans: Column, remove_fn: Callable[..., bytes | None]
) -> Column:
    """Apply `remove_fn` to each text and its spans, returning null for texts without spans."""

    def remove_from_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), spans.to_pylist(), strict=True)
        return pa.array(
            [text and remove_fn(text, text_spans) for text, text_spans in rows],
            pa.binary(),
        )

    # Texts without spans stay in the JVM. The UDF is marked nondeterministic so that a filter on
    # its result does not evaluate it again.
    affected_text = when(size(spans) > 0, text_bytes())
    return make_arrow_udf(spark, remove_from_batch, "binary").asNondeterministic()(
        affected_text, spans
    )


def bytes_outside_spans(spark: SparkSession, spans: Column) -> Column:
    """Return the text's bytes outside the spans, even if a span splits a multibyte character."""
    return coalesce(_apply_span_removal(spark, spans, _remove_byte_spans), text_bytes())


def remove_repeats(
    docs: DataFrame,
    length: int = 400,
    slice_rows: int = 2000,
    allowance: RepeatLimit = RepeatLimit(),
) -> DataFrame:
    """Remove the spans found by `find_repeats` and drop rows whose text becomes empty.

    Spans within `allowance` are retained; by default none are. Partially covered characters are
    also removed. Rows with nothing to remove, including null and empty texts, are left unchanged.
    """
    spans_column = get_unused_column_name(docs, "_repeats")
    cleaned_column = get_unused_column_name(docs, "_rest")
    spans = _find_spans_by_digest(docs, length, slice_rows).toDF("digest", spans_column)
    cleaned_bytes = _apply_span_removal(
        docs.sparkSession,
        col(spans_column),
        partial(_remove_character_spans, allowance),
    )
    cleaned_docs = attach(docs, digest(text_or_empty()), spans).withColumn(
        cleaned_column, cleaned_bytes.cast("string")
    )
    cleaned_text = col(cleaned_column)
    retained_docs = cleaned_docs.filter(cleaned_text.isNull() | (cleaned_text != ""))
    return replace_text(retained_docs, cleaned_text.isNotNull(), cleaned_text).drop(
        spans_column, cleaned_column
    )
