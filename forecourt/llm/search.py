"""Exact top-k inner product search, pruned using per-segment means and standard deviations.

Over a segment of n components, the squared distance between two vectors is at least n times the sum
of the squared differences of their means and of their standard deviations; see Hwang et al., "A
Fast Nearest Neighbor Search Algorithm by Nonlinear Embedding" (CVPR 2012). Since the norms are
known, this gives an upper bound on the inner product. Progressively shorter segments tighten the
bound, and only pairs that could still enter a query's top k are scored.

Queries and candidates are hash-partitioned into blocks of bounded size, and each pair of blocks is
searched independently. Query blocks are processed one at a time and their shuffle files are then
released, so disk usage scales with the number of candidates, not queries. Nothing is broadcast.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from forecourt.llm.execution import freeing_shuffles, map_cogroups
from forecourt.runtime.filesystem import escape_glob
from forecourt.runtime.scratch import (
    checkpoint_with_metrics,
    create_scratch_folder,
    temporary_pins,
)

_INT64_INFO = np.iinfo(np.int64)
_EXACT_DOUBLE_LIMIT = 2.0**52
_ROUNDING_TOLERANCE = 1e-9
_SEGMENT_LENGTHS = (16, 4, 2)
_QUERY_BATCH_SIZE = 256
_FEWEST_CANDIDATES, _MOST_CANDIDATES = 64, 1024
_MIN_BLOCK_SIZE = 4096
_COPIES_PER_TASK = 16
_MAX_TASKS = 1 << 16
_RESULT_COLUMNS = "query_id long, rank int, vec_id long, score long"

# Above this fraction of unpruned pairs, a dense matrix product is cheaper than gathering vectors.
_DENSE_SHARE = 0.02


def compute_segment_statistics(vectors: np.ndarray, segment_length: int) -> np.ndarray:
    """Return segment statistics whose inner products upper-bound those of the original vectors."""
    segments = vectors.reshape(len(vectors), -1, segment_length)
    rounding_margin = np.sqrt(_ROUNDING_TOLERANCE / segment_length) * np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    return np.sqrt(segment_length) * np.hstack(
        [segments.mean(axis=2), segments.std(axis=2), rounding_margin]
    )


class _VectorBlock:
    """Quantized vectors sorted by id, with their segment statistics from coarse to fine."""

    def __init__(self, rows: pa.Table, dimensions: int, scale: float):
        rows = rows.sort_by("vec_id")
        embeddings = rows["embedding"].combine_chunks()
        padded = np.zeros((len(rows), dimensions))
        value_mask = (
            np.arange(dimensions) < embeddings.value_lengths().to_numpy()[:, None]
        )
        padded[value_mask] = embeddings.flatten().to_numpy()
        self.ids = rows["vec_id"].to_numpy()
        self.vectors = np.floor(
            scale * padded.clip(_INT64_INFO.min / scale, _INT64_INFO.max / scale)
        )
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        self.summaries = [
            compute_segment_statistics(self.vectors, size) for size in _SEGMENT_LENGTHS
        ]


def _compute_inner_products(
    left: np.ndarray, right: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return a matrix of inner products, computed for at least the pairs selected by `mask`."""
    if np.count_nonzero(mask) > _DENSE_SHARE * mask.size:
        return left @ right.T
    products, (rows, columns) = np.zeros(mask.shape), np.nonzero(mask)
    products[rows, columns] = np.einsum("ij,ij->i", left[rows], right[columns])
    return products


def _find_pairs_meeting_threshold(
    queries: _VectorBlock,
    query_slice: slice,
    candidates: _VectorBlock,
    candidate_slice: slice,
    thresholds: np.ndarray,
) -> np.ndarray:
    """Return a 3 x n array of query index, candidate index and score for pairs meeting the threshold."""
    mask = queries.ids[query_slice, None] != candidates.ids[candidate_slice]
    for query_stats, candidate_stats in zip(queries.summaries, candidates.summaries):
        mask &= (
            _compute_inner_products(
                query_stats[query_slice], candidate_stats[candidate_slice], mask
            )
            >= thresholds[:, None]
        )
    query_vectors = queries.vectors[query_slice]
    candidate_vectors = candidates.vectors[candidate_slice]
    rows, columns = np.nonzero(mask)
    norm_products = (
        queries.lengths[query_slice][rows]
        * candidates.lengths[candidate_slice][columns]
    )
    products = _compute_inner_products(query_vectors, candidate_vectors, mask)[
        rows, columns
    ]
    scores = np.where(norm_products < _EXACT_DOUBLE_LIMIT, products, 0).astype(np.int64)
    for pair in np.flatnonzero(norm_products >= _EXACT_DOUBLE_LIMIT):
        score = sum(
            int(x) * int(y)
            for x, y in zip(query_vectors[rows[pair]], candidate_vectors[columns[pair]])
        )
        scores[pair] = min(max(score, _INT64_INFO.min), _INT64_INFO.max)
    return np.stack([rows, columns + candidate_slice.start, scores])[
        :, scores >= thresholds[rows]
    ]


def _find_block_top_k(
    queries: _VectorBlock, query_slice: slice, candidates: _VectorBlock, k: int
) -> pa.Table:
    """Scan candidates in growing batches, raising each query's threshold above its k-th score."""
    top_k = np.zeros((3, 0), np.int64)
    thresholds = np.full(len(queries.ids[query_slice]), -np.inf)
    start = 0
    while start < len(candidates.ids):
        candidate_slice = slice(
            start, start + min(max(start, _FEWEST_CANDIDATES), _MOST_CANDIDATES)
        )
        top_k = np.hstack(
            [
                top_k,
                _find_pairs_meeting_threshold(
                    queries, query_slice, candidates, candidate_slice, thresholds
                ),
            ]
        )
        top_k = top_k[:, np.lexsort((top_k[1], ~top_k[2], top_k[0]))]
        ranks = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
        query_idx, _, kth_scores = top_k[:, ranks == k - 1]
        # Later candidates have larger ids and lose ties.
        thresholds[query_idx] = kth_scores + 0.5
        top_k = top_k[:, ranks < k]
        start = candidate_slice.stop
    columns = [queries.ids[query_slice][top_k[0]], candidates.ids[top_k[1]], top_k[2]]
    return pa.table(columns, ["query_id", "vec_id", "score"])


def _search_blocks(
    k: int,
    dimensions: int,
    scale: float,
    query_rows: pa.Table,
    candidate_rows: pa.Table,
) -> list[pa.Table]:
    if not len(query_rows) or not len(candidate_rows):
        return []
    queries, candidates = (
        _VectorBlock(rows, dimensions, scale) for rows in (query_rows, candidate_rows)
    )
    query_slices = (
        slice(start, start + _QUERY_BATCH_SIZE)
        for start in range(0, len(query_rows), _QUERY_BATCH_SIZE)
    )
    return [
        _find_block_top_k(queries, query_slice, candidates, k)
        for query_slice in query_slices
    ]


def _prepare_vectors(vectors: DataFrame) -> tuple[DataFrame, int, int]:
    """Checkpoint one finite vector per id and return them with their count and maximum dimension."""
    is_finite = (
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    )
    checkpointed, metrics = checkpoint_with_metrics(
        vectors.select(col("vec_id").cast("long"), "embedding")
        .filter(f"vec_id IS NOT NULL AND {is_finite}")
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding")),
        rows=count("*"),
        dimensions=expr("coalesce(max(size(embedding)), 0)"),
    )
    return checkpointed, metrics["rows"], metrics["dimensions"]


def _block_id(num_blocks: int) -> Column:
    return pmod(xxhash64("vec_id"), num_blocks).cast("int")


def _search_query_block(
    queries: DataFrame,
    candidates: DataFrame,
    num_blocks: int,
    search_fn: Callable,
    k: int,
) -> DataFrame:
    """Search one query block against `num_blocks` candidate blocks and keep the top k per query."""
    repartitioned = queries.repartition(1 + num_blocks // _COPIES_PER_TASK, "vec_id")
    replicated_queries = repartitioned.withColumn(
        "block", explode(sequence(lit(0), lit(num_blocks - 1)))
    )
    candidate_blocks = candidates.withColumn("block", _block_id(num_blocks))
    # Blocks are small but compute-intensive, so Spark must not coalesce their partitions.
    num_partitions = min(2 * num_blocks, _MAX_TASKS)
    grouped = (
        df.repartition(num_partitions, "block").groupBy("block")
        for df in (replicated_queries, candidate_blocks)
    )
    matches = map_cogroups(
        *grouped, search_fn, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    scale: float = 256,
    block_components: int = 1 << 22,
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for each query's top k, excluding itself.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Each component x is
    quantized to floor(scale * x) and the score is the inner product, both clamped to the range of a
    long. Ties go to the smaller id, and shorter vectors are zero-padded. Rows with a null id or
    vector, or a null or non-finite component, are skipped. Rows are deduplicated by id, keeping the
    lexicographically greatest vector. If either input is empty, no rows are returned.
    `block_components` bounds per-task memory and does not affect the result.
    """
    spark = candidates.sparkSession
    scratch_dir = create_scratch_folder(spark)
    with temporary_pins(), freeing_shuffles(spark):
        queries, query_count, query_dimensions = _prepare_vectors(queries)
        candidates, candidate_count, candidate_dimensions = _prepare_vectors(candidates)
        num_segments = -(
            -max(query_dimensions, candidate_dimensions, 1) // _SEGMENT_LENGTHS[0]
        )
        dimensions = num_segments * _SEGMENT_LENGTHS[0]
        search_fn = partial(_search_blocks, k, dimensions, scale)

        num_query_blocks = 1 + query_count * dimensions // block_components
        parallelism = min(
            spark.sparkContext.defaultParallelism, candidate_count // _MIN_BLOCK_SIZE
        )
        num_candidate_blocks = max(
            1 + candidate_count * dimensions // block_components, parallelism
        )
        for block_idx in range(num_query_blocks):
            query_block = queries.filter(_block_id(num_query_blocks) == block_idx)
            _search_query_block(
                query_block, candidates, num_candidate_blocks, search_fn, k
            ).write.parquet(scratch_dir, mode="append")
    return spark.read.schema(_RESULT_COLUMNS).parquet(escape_glob(scratch_dir))
