"""Test packed key sets and fingerprints against plain Python sets."""

import random
from collections import Counter

import pytest

from forecourt.operators.checks import (
    NOT_NULL,
    RELATIONSHIP,
    UNIQUE,
    Check,
    count_failures,
)
from forecourt.operators.compare import find_mismatched_keys
from forecourt.operators.copies import ROW_WEIGHT_COL
from forecourt.operators.keys import (
    KeySet,
    count_distinct_keys,
    find_missing_keys,
    find_duplicate_keys,
)
from forecourt.runtime.frames import create_local_df
from forecourt.runtime.scratch import checkpoint
from forecourt.runtime.sizing import fits_broadcast
from tests.support import assert_same_rows, settings

BOUNDARY_KEYS = [
    None,
    -(2**63),
    -65,
    -64,
    -17,
    -16,
    -1,
    0,
    15,
    16,
    63,
    64,
    2**32,
    2**63 - 1,
]


def random_keys(seed):
    rng = random.Random(seed)
    return rng.choices(BOUNDARY_KEYS, k=25) + rng.choices(range(-150, 150), k=200)


@pytest.fixture
def keys(spark):
    return lambda values: create_local_df(spark, zip(values), "key bigint")


def test_membership(keys, any_scale):
    members = set(random_keys(1)) - {None}
    probes = random_keys(2) + BOUNDARY_KEYS
    key_set = KeySet(keys(random_keys(1)))
    df = keys(probes)
    assert_same_rows(
        key_set.flag(df, "found"), [(key, key in members) for key in probes]
    )
    assert_same_rows(key_set.rows_in(df), [(key,) for key in probes if key in members])
    assert_same_rows(
        key_set.rows_not_in(df), [(key,) for key in probes if key not in members]
    )


@pytest.mark.parametrize("order", [("number", "text"), ("text", "number")])
def test_composite_key_membership(spark, order):
    schema = "number int, text string"
    key_set = KeySet(
        create_local_df(spark, [(1, "a"), (2, "b"), (3, None)], schema).select(*order)
    )
    df = create_local_df(
        spark, [(1, "a"), (1, "b"), (2, "a"), (3, None), (None, "a")], schema
    )
    assert_same_rows(key_set.rows_in(df), [(1, "a")])


def test_packing_makes_dense_keys_broadcastable(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "200k"}):
        keys_df = checkpoint(spark.range(1_000_000).filter("hash(id) % 10 <> 0"))
        assert not fits_broadcast(keys_df) and KeySet(keys_df).fits_broadcast


def test_finds_candidate_locations_at_bigint_bounds(spark, keys):
    df = create_local_df(
        spark, [(key, str(key)) for key in BOUNDARY_KEYS], "key bigint, place string"
    )
    locations_df = KeySet(keys([-(2**63), 2**63 - 1])).places_near(df, "place")
    assert_same_rows(locations_df, [(str(-(2**63)),), (str(2**63 - 1),)])


def test_finds_missing_keys(keys):
    left_keys = random_keys(3) + BOUNDARY_KEYS
    right_keys = random_keys(4)
    expected = set(left_keys) - set(right_keys) - {None}
    assert_same_rows(
        find_missing_keys(keys(left_keys), keys(right_keys), "key"), zip(expected)
    )


def test_counts_duplicate_and_distinct_keys(spark, any_scale):
    rng = random.Random(5)
    weighted_rows = [
        (rng.choice("ab"), key, rng.choice([1, 1, 1, 3])) for key in random_keys(5)
    ]
    counts = Counter()
    for group, key, weight in weighted_rows:
        if key is not None:
            counts[group, key] += weight
    df = create_local_df(
        spark,
        [*weighted_rows, ("c", None, 2)],
        f"part string, key long, {ROW_WEIGHT_COL} long",
    )

    duplicates = [
        (*group_and_key, count) for group_and_key, count in counts.items() if count > 1
    ]
    assert_same_rows(find_duplicate_keys(df, "key", ["part"]), duplicates)
    distinct_counts = Counter(group for group, _ in counts)
    assert_same_rows(
        count_distinct_keys(df, "key", ["part"]), [*distinct_counts.items(), ("c", 0)]
    )


def test_detects_mismatches_that_collide_under_naive_hashing(spark):
    row_a, row_b = ("x", "y"), ("y", "x")
    cases = {
        "null moves": ([(None, "x")], [("x", None)]),
        "null or empty": ([(None, "x")], [("", "x")]),
        "text moves": ([("ab", "c")], [("a", "bc")]),
        "pairs": ([row_a, row_a], [row_b, row_b]),
        "proportions": ([row_a, row_a, row_b], [row_a, row_b, row_b]),
        "repeat": ([row_a], [row_a, row_a]),
        "one side": ([row_a], []),
        "same": (
            [row_a, row_b, row_a, (None, None)],
            [(None, None), row_b, row_a, row_a],
        ),
        None: ([row_a], [row_b]),
    }
    left, right = (
        create_local_df(
            spark,
            [(key, *row) for key, sides in cases.items() for row in sides[side]],
            "key string, a string, b string",
        )
        for side in (0, 1)
    )
    expected = [(key, *map(len, cases[key])) for key in cases.keys() - {"same", None}]
    assert_same_rows(find_mismatched_keys(left, right, "key"), expected)


def test_checks_support_mixed_string_and_numeric_keys(spark, any_scale):
    schema = "code string, number int"
    models = {
        "parent": create_local_df(
            spark, [("a", 1), ("a", 2), ("b", 2), (None, 3), (None, 3)], schema
        ),
        "child": create_local_df(
            spark, [("a", 9), ("z", 1), ("z", None), (None, 1), ("", 1)], schema
        ),
    }
    expected = {
        Check("parent", "code", UNIQUE): 1,
        Check("parent", "number", UNIQUE): 2,
        Check("child", "code", NOT_NULL): 1,
        Check("child", "code", RELATIONSHIP, "parent"): 3,
        Check("child", "number", RELATIONSHIP, "parent"): 1,
    }
    assert_same_rows(
        count_failures(models, list(expected)).drop("passed"),
        [
            (check.model, check.column, check.kind, count)
            for check, count in expected.items()
        ],
    )
