import math

import numpy as np
import pytest

from forecourt.definitions import render_sql_definition
from forecourt.llm.queries import nearest_embeddings
from forecourt.llm.search import compute_segment_statistics, search_top_k
from forecourt.runtime.frames import create_local_df
from tests.llm.corpora import with_clashing_columns
from tests.support import assert_matches_sql, assert_same_rows


def vectors(spark, rows):
    return with_clashing_columns(
        create_local_df(spark, rows, "vec_id long, embedding array<double>")
    )


def reference_top_k(queries, candidates, k=5):
    def score(left, right):
        dot_product = sum(
            math.floor(256 * x) * math.floor(256 * y) for x, y in zip(left, right)
        )
        return min(max(dot_product, -(2**63)), 2**63 - 1)

    for query_id, query in queries:
        ranked = sorted(
            (-score(query, vector), i) for i, vector in candidates if i != query_id
        )
        yield from (
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(ranked[:k], 1)
        )


def test_nearest_embeddings_matches_sql_definition(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    sql = render_sql_definition("nearest_embeddings")
    assert_matches_sql(nearest_embeddings(spark, data_dir), sql, data_dir)


def test_upper_bounds_hold_and_tighten_with_shorter_segments():
    embeddings = np.random.default_rng(8).integers(-256, 256, (200, 32)).astype(float)
    summaries = [
        *(compute_segment_statistics(embeddings, length) for length in (16, 4, 2)),
        embeddings,
    ]
    bounds = [summary @ summary.T for summary in summaries]
    assert all(
        (coarse >= fine - 1e-6).all() for coarse, fine in zip(bounds, bounds[1:])
    )
    assert (bounds[-2] >= bounds[-1]).all()


@pytest.mark.parametrize("block_components", [1000, 1 << 19])
def test_top_k_with_ties_matches_brute_force_for_any_block_size(
    spark, block_components
):
    rng = np.random.default_rng(9)
    embeddings = rng.normal(size=(400, 19)).round(1)
    embeddings[::3] = embeddings[0]
    rows = list(zip(rng.permutation(400).tolist(), embeddings.tolist()))
    queries_df = vectors(spark, rows[:70])
    candidates_df = vectors(spark, rows)
    result_df = search_top_k(
        queries_df, candidates_df, block_components=block_components
    )
    assert_same_rows(result_df, reference_top_k(rows[:70], rows))


def test_handles_block_without_queries(spark):
    rows = [(vec_id, [float(vec_id)] * 40) for vec_id in range(3)]
    result_df = search_top_k(
        vectors(spark, rows[1:2]), vectors(spark, rows), block_components=48
    )
    assert_same_rows(result_df, reference_top_k(rows[1:2], rows))


def test_handles_edge_case_vectors(spark):
    valid = [
        (0, [1.0, -0.001]),
        (-50, [0.5]),
        (1, []),
        (2, [3e5 + 0.3, 1e6]),
        (3, [1e15, -1e15]),
    ]
    invalid = [
        (4, None),
        (5, [None, 1.0]),
        (6, [math.nan]),
        (7, [-math.inf]),
        (None, [1.0]),
    ]
    df = vectors(spark, [*valid, *valid, *invalid, (0, [0.0])])
    assert_same_rows(search_top_k(df, df), reference_top_k(valid, valid))


def test_returns_no_rows_for_empty_or_self_only_input(spark):
    single_df = vectors(spark, [(0, [1.0])])
    empty_df = vectors(spark, [])
    assert all(
        search_top_k(*inputs).collect() == []
        for inputs in [
            (single_df, single_df),
            (single_df, empty_df),
            (empty_df, empty_df),
        ]
    )
