import random
from collections import Counter, defaultdict
from functools import cache
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from forecourt.llm.encoding import TOKEN_ID
from forecourt.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from forecourt.llm.packing_plan import best_fit_decreasing, fix_dominant_bins, plan_bins
from forecourt.llm.queries import BYTE_TOKENIZER, packed_pieces, get_tokenizer_path
from forecourt.runtime.frames import create_local_df
from tests.llm.corpora import create_documents_df, random_text, with_clashing_columns
from tests.support import assert_same_rows, largest_partition_share, tuples


def count_sequences(packed_df, capacity):
    """Assert that sequences have no gaps or overflow, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    positions_df = packed_df.select("sequence_id", "offset", "length")
    for sequence_id, offset, length in sorted(tuples(positions_df)):
        assert offset == sequence_lengths[sequence_id] <= capacity - length
        sequence_lengths[sequence_id] += length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@cache
def fewest_bins(items, capacity, rooms=()):
    if not items:
        return len(rooms)
    options = [
        (*rooms[:i], residual - items[0], *rooms[i + 1 :])
        for i, residual in enumerate(rooms)
    ]
    options.append((*rooms, capacity - items[0]))
    return min(
        fewest_bins(items[1:], capacity, (*sorted(o),)) for o in options if min(o) >= 0
    )


def count_bins(plan):
    return sum(bins.count for bins in plan)


def test_packs_all_tokens_at_least_as_tightly_as_best_fit(spark, corpus):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    expected = []
    for doc_id, text in corpus.docs:
        ids = np.array([*tokenizer.encode(text or "").ids, 2], TOKEN_ID)
        stops = range((len(ids) - 1) % 1024 + 1, len(ids) + 1, 1024)
        for piece, (start, stop) in enumerate(zip([0, *stops], stops)):
            expected.append(
                (doc_id, piece, start, stop - start, crc32(ids[start:stop]))
            )
    packed_df = packed_pieces(spark, corpus.folder)
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    histogram = Counter(row[3] for row in expected)
    assert count_sequences(packed_df, 1024) <= count_bins(
        best_fit_decreasing(histogram, 1024)
    )


def test_dominance_reduction_preserves_optimal_bin_count():
    rng, cases_with_triples = random.Random(3), 0
    for _ in range(600):
        items = tuple(sorted((rng.randint(6, 18) for _ in range(8)), reverse=True))
        fixed_bins, remaining_counts = fix_dominant_bins(Counter(items), 30)
        remaining_items = tuple(Counter(remaining_counts).elements())
        assert count_bins(fixed_bins) + fewest_bins(remaining_items, 30) == fewest_bins(
            items, 30
        )
        cases_with_triples += any(
            sum(n for _, n in bins.contents) == 3 for bins in fixed_bins
        )
    assert cases_with_triples


def test_histogram_best_fit_matches_per_item_best_fit():
    rng = random.Random(4)
    for _ in range(100):
        items, residuals = rng.choices(rng.sample(range(1, 41), 6), k=80), []
        for item in sorted(items, reverse=True):
            residual = min(
                (residual for residual in residuals if residual >= item), default=40
            )
            if residual < 40:
                residuals.remove(residual)
            residuals.append(residual - item)
        plan = best_fit_decreasing(Counter(items), 40)
        assert sorted(bins.room for bins in plan for _ in range(bins.count)) == sorted(
            residuals
        )


def test_plan_size_is_bounded_regardless_of_piece_count():
    rng = random.Random(5)
    histogram = {length: rng.randrange(10**12) // length for length in range(1, 1025)}
    plan = plan_bins(histogram, 1024)
    packed_counts = Counter()
    for bins in plan:
        for length, count in bins.contents:
            packed_counts[length] += count * bins.count
    assert packed_counts == histogram and len(plan) < 4 * 1024
    assert (
        count_bins(plan) < 1.001 * sum(size * n for size, n in histogram.items()) / 1024
    )


def test_equal_length_pieces_do_not_skew_partitions(spark, large_scale):
    pieces_df = (
        with_clashing_columns(spark.range(3000))
        .drop("length")
        .selectExpr("*", "3 AS length")
    )
    packed_df = pack_pieces(pieces_df, 10)
    assert (
        count_sequences(packed_df, 10) == 1000
        and largest_partition_share(packed_df) < 0.6
    )


def test_assembled_sequences_contain_pieces_at_assigned_offsets(spark):
    docs_df = create_documents_df(spark, [(n, random_text(n, n)) for n in range(40)])
    packed_df = pack_pieces(
        split_into_pieces(docs_df, get_tokenizer_path(BYTE_TOKENIZER), 2, 32), 32
    )
    sequences = dict(tuples(assemble_sequences(packed_df).drop("pieces")))
    for sequence_id, offset, ids in tuples(
        packed_df.select("sequence_id", "offset", "token_ids")
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_rejects_pieces_with_invalid_length(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(create_local_df(spark, zip([None, 0, 5, 11]), "length int"), 10)
