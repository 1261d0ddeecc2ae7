import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from forecourt.llm.queries import simhash_groups
from forecourt.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    compute_simhash,
    find_hamming_links,
)
from forecourt.runtime.frames import create_local_df
from tests.llm.corpora import create_documents_df, random_text, with_clashing_columns
from tests.support import assert_same_rows, tuples


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_pairs(fingerprints):
    return [
        pair
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= 3
    ]


def test_groups_match_brute_force_comparison(spark, corpus):
    doc_fingerprints = [
        (doc_id, reference_simhash(text)) for doc_id, text in corpus.docs
    ]
    fingerprints = {fp for _, fp in doc_fingerprints}
    components = reference_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )

    def min_doc_id(component):
        return min(
            (i for i, fp in doc_fingerprints if fp in component and i is not None),
            default=None,
        )

    expected = [
        (doc_id, f"{fp:016x}", min_doc_id(components[fp]))
        for doc_id, fp in doc_fingerprints
    ]
    assert_same_rows(simhash_groups(spark, corpus.folder), expected)


def test_simhash_matches_reference_across_shingle_blocks():
    text = "x y z " * 22_000 + random_text("tail", 70_000)
    assert compute_simhash(text.encode()) % 2**64 == reference_simhash(text)


def test_any_three_free_bits_are_excluded_by_some_mask():
    for fixed_mask in [0, *build_covering_masks(3)]:
        masks = build_covering_masks(3, fixed_mask)
        free_bits = [1 << bit for bit in range(64) if not fixed_mask >> bit & 1]
        assert all(mask & fixed_mask == fixed_mask != mask for mask in masks)
        assert all(
            any(not mask & sum(bits) for mask in masks)
            for bits in combinations(free_bits, 3)
        )


@pytest.mark.parametrize("bucket_limit", [8, 1024])
def test_oversized_buckets_preserve_connected_components(spark, bucket_limit):
    rng = random.Random(1)
    base_fingerprint = rng.getrandbits(63)
    bit_flips = (rng.sample(range(63), rng.randint(1, 6)) for _ in range(300))
    fingerprints = {
        base_fingerprint ^ sum(1 << bit for bit in bits) for bits in bit_flips
    }
    df = create_local_df(spark, zip(fingerprints), "fingerprint long")
    edges = tuples(find_hamming_links(df, bucket_limit=bucket_limit))
    expected = reference_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    assert reference_components(fingerprints, edges) == expected and 1 < len(
        set(expected.values())
    ) < len(fingerprints)


def test_deduplication_keeps_one_row_per_group(spark):
    text = random_text("original", 3000)
    other_text = random_text("other", 100)
    docs = [
        (5, text),
        (5, text),
        (7, text.upper().lower() + " more"),
        (None, text),
        (5, other_text),
    ]
    docs += [(None, random_text("alone", 100)), (8, None), (9, " ")]
    input_df = with_clashing_columns(create_documents_df(spark, docs))
    expected_df = with_clashing_columns(
        create_documents_df(spark, [docs[0], *docs[4:7]])
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert_same_rows(deduplicated_df, expected_df)
