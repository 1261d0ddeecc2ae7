"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing.

The masks follow Pagh, "Locality-sensitive Hashing without False Negatives" (SODA 2016): any two
fingerprints within the Hamming radius collide under at least one mask, so no pair is missed.
Buckets too large for one task are split by applying the same scheme to their unmasked bits.
"""

from collections.abc import Iterator
from functools import partial
from itertools import cycle, islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, isnull, struct
from xxhash import xxh64_digest

from forecourt.llm.documents import document_key, text_bytes
from forecourt.llm.execution import (
    Batches,
    attach,
    with_join_hint,
    map_batches,
    materialize,
    get_unused_column_name,
)
from forecourt.operators.components import find_connected_components
from forecourt.operators.joins import lookup_join
from forecourt.runtime.frames import union_all
from forecourt.runtime.scratch import temporary_pins

_BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535
_BUCKET_COLUMNS = ["mask", "masked"]


def compute_simhash(text: bytes, shingle_words: int = 3) -> int:
    """Return a text's signed 64-bit SimHash: the bitwise majority of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    `shingle_words` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxh64_digest, shingles, repeat(_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    shingle_count = 0
    while hash_batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(hash_batch, np.uint8)).reshape(-1, _BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        shingle_count += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count).tobytes(), "big", signed=True
    )


def build_covering_masks(radius: int, base_mask: int = 0) -> set[int]:
    """Return extensions of `base_mask` such that any `radius` unset bits stay unset in at least one.

    Each unset bit is assigned a vector of `radius + 1` bits. Each nonzero selector vector defines a
    mask from the bits whose vectors are not orthogonal to it over GF(2). Coverage is guaranteed
    because any `radius` vectors have a common orthogonal selector.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    signed_bits = [
        *(1 << position for position in range(_BITS - 1)),
        -(1 << (_BITS - 1)),
    ]
    free_bit_vectors = list(
        zip((bit for bit in signed_bits if not bit & base_mask), cycle(vectors))
    )
    return {
        base_mask
        | sum(
            bit
            for bit, vector in free_bit_vectors
            if (vector & selector).bit_count() % 2
        )
        for selector in vectors
    }


def _fingerprint_batches(shingle_words: int, batches: Batches) -> Iterator[tuple]:
    for keys, texts in (batch.columns for batch in batches):
        yield keys, [compute_simhash(text.as_py(), shingle_words) for text in texts]


def _union_components(
    roots: np.ndarray, left_nodes: np.ndarray, right_nodes: np.ndarray
) -> np.ndarray:
    """Merge the components of each node pair in a fully path-compressed union-find forest."""
    while (is_disjoint := roots[left_nodes] != roots[right_nodes]).any():
        left_nodes = roots[left_nodes[is_disjoint]]
        right_nodes = roots[right_nodes[is_disjoint]]
        np.minimum.at(
            roots,
            np.maximum(left_nodes, right_nodes),
            np.minimum(left_nodes, right_nodes),
        )
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots


def _link_buckets(radius: int, batches: Batches) -> Iterator[tuple]:
    """Yield at most one edge per bucket member, transitively connecting its pairs within `radius`."""
    for (buckets,) in (batch.columns for batch in batches):
        fingerprints = buckets.flatten().to_numpy()
        bucket_sizes = buckets.value_lengths().to_numpy()
        bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
        roots = np.arange(len(fingerprints))
        indices = np.arange(len(fingerprints))
        for offset in range(1, bucket_sizes.max(initial=0)):
            indices = indices[indices + offset < bucket_ends[indices]]
            differing_bits = (
                fingerprints[indices] ^ fingerprints[indices + offset]
            ).view(np.uint64)
            matched_indices = indices[np.bitwise_count(differing_bits) <= radius]
            roots = _union_components(roots, matched_indices, matched_indices + offset)
        non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
        yield fingerprints[non_roots], fingerprints[roots[non_roots]]


def _assign_buckets(members_df: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Assign each fingerprint to one bucket per covering mask derived from its current `mask`."""

    def format_map_entry(mask: int) -> str:
        return f"{mask}L, array({', '.join(f'{child_mask}L' for child_mask in build_covering_masks(radius, mask))})"

    explode_masks_sql = (
        f"explode(map({', '.join(map(format_map_entry, masks))})[mask]) AS mask"
    )
    exploded_df = members_df.selectExpr("fingerprint", explode_masks_sql)
    return exploded_df.selectExpr("*", "fingerprint & mask AS masked")


def find_hamming_links(
    fingerprints_df: DataFrame, radius: int = 3, bucket_limit: int = 1024
) -> DataFrame:
    """Return edges over distinct `fingerprint` values that connect all pairs within the Hamming radius.

    Pairwise comparison is limited to buckets of at most `bucket_limit` fingerprints. The limit only
    affects performance: larger buckets are split with more masks, halving their unmasked bits each time.
    """
    if bucket_limit < 2**radius:
        raise ValueError(
            f"A radius of {radius} needs a bucket limit of {2**radius} or more."
        )
    members_df = fingerprints_df.selectExpr("fingerprint", "0L AS mask")
    masks = [0]
    bucket_dfs = []
    while masks:
        bucketed_df = _assign_buckets(members_df, masks, radius)
        bucket_sizes_df = bucketed_df.groupBy(*_BUCKET_COLUMNS).count()
        oversized_df = materialize(
            bucket_sizes_df.filter(col("count") > bucket_limit).drop("count")
        )
        masks = [mask for (mask,) in oversized_df.select("mask").distinct().collect()]
        if masks:
            members_df = materialize(
                lookup_join(
                    bucketed_df, oversized_df, _BUCKET_COLUMNS, "left_semi"
                ).drop("masked")
            )
            bucketed_df = lookup_join(
                bucketed_df, oversized_df, _BUCKET_COLUMNS, "left_anti"
            )
        bucket_dfs.append(
            bucketed_df.groupBy(*_BUCKET_COLUMNS).agg(
                collect_list("fingerprint").alias("prints")
            )
        )
    candidates_df = union_all(bucket_dfs).filter("size(prints) > 1").select("prints")
    return map_batches(
        candidates_df, partial(_link_buckets, radius), "one long, other long"
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    texts_df = docs.select(document_key().alias("document"), text_bytes().alias("text"))
    schema = f"document {texts_df.schema['document'].dataType.simpleString()}, fingerprint long"
    return materialize(
        map_batches(texts_df, partial(_fingerprint_batches, shingle_words), schema)
    )


def _find_group_representatives(
    fingerprints_df: DataFrame, radius: int, bucket_limit: int
) -> DataFrame:
    """Map each distinct fingerprint to the smallest document key in its group, with null ids last."""
    first_document = F.min(struct(isnull("document.doc_id"), "document")).alias("first")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(first_document)
    )
    components_df = find_connected_components(
        find_hamming_links(distinct_df, radius, bucket_limit)
    )
    labeled_df = attach(distinct_df, col("fingerprint"), components_df)
    root = coalesce("root", "fingerprint")
    representatives_df = labeled_df.groupBy(root.alias("root")).agg(
        F.min("first")["document"].alias("leader")
    )
    return attach(labeled_df, root, materialize(representatives_df)).select(
        "fingerprint", "leader"
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, bucket_limit: int = 1024
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`.

    Fingerprints are connected if their Hamming distance is at most `radius`. `component_id` is the
    smallest `doc_id` in the connected component, and is null only if all of its ids are null.

    Null texts and texts with no words share fingerprint 0. Duplicate rows are preserved, long texts
    are hashed in full, other columns are ignored, and empty input returns no rows.
    """
    with temporary_pins() as keep:
        fingerprints_df = keep(_compute_fingerprints(docs, shingle_words))
        representatives_df = keep(
            materialize(
                _find_group_representatives(fingerprints_df, radius, bucket_limit)
            )
        )
    return attach(fingerprints_df, col("fingerprint"), representatives_df).selectExpr(
        "document.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, bucket_limit: int = 1024
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the smallest id is kept. Ties are broken by a hash of the text.
    """
    join_key = get_unused_column_name(docs, "_document")
    with temporary_pins() as keep:
        representatives_df = _find_group_representatives(
            _compute_fingerprints(docs, shingle_words), radius, bucket_limit
        )
        retained_keys_df = keep(
            materialize(
                representatives_df.select(col("leader").alias(join_key)).distinct()
            )
        )
    # Match the materialized key type so the join needs no cast and reuses the deduplication shuffle.
    keyed_df = docs.withColumn(
        join_key, document_key().cast(retained_keys_df.schema[join_key].dataType)
    )
    deduplicated_df = keyed_df.dropDuplicates([join_key])
    return deduplicated_df.join(
        with_join_hint(retained_keys_df), join_key, "left_semi"
    ).drop(join_key)
