"""Test the skew-safe operators against brute-force implementations."""

import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from forecourt.operators.as_of import as_of_join
from forecourt.operators.components import find_connected_components
from forecourt.operators.copies import (
    ROW_WEIGHT_COL,
    collapse_duplicates,
    expand_duplicates,
    join_and_expand,
)
from forecourt.operators.joins import find_hot_keys, join_aggregate, lookup_join
from forecourt.operators.median import compute_median_bounds
from forecourt.operators.neighbours import find_lower_neighbours
from forecourt.operators.running import (
    partition_into_slices,
    highest,
    min_aggregate,
    add_running_aggregates,
    total,
)
from forecourt.runtime.frames import create_local_df
from tests.support import (
    assert_same_rows,
    largest_partition_share,
    get_formatted_plan,
    settings,
    tuples,
)


def create_skewed_df(spark, num_rows, hot_key, id_col):
    """Create a DataFrame where half the rows have `hot_key` and a sixth have a null key."""
    key_expr = f"CASE WHEN id % 2 = 0 THEN {hot_key} WHEN id % 3 > 0 THEN id END AS key"
    return spark.range(num_rows, numPartitions=16).selectExpr(
        key_expr, f"id AS {id_col}"
    )


def test_finds_hot_keys(spark, large_scale):
    assert set(find_hot_keys(create_skewed_df(spark, 3000, 7, "row"), col("key"))) == {
        7,
        None,
    }
    assert find_hot_keys(spark.range(3000), col("id")) == {}
    assert find_hot_keys(spark.range(0), col("id")) == {}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot_in_table", [7, 11])
def test_salted_join_matches_unsalted_join(spark, large_scale, how, hot_in_table):
    df = create_skewed_df(spark, 600, 7, "row")
    lookup_df = create_skewed_df(spark, 120, hot_in_table, "entry").selectExpr(
        "int(key) AS key", "entry"
    )
    joined_df = lookup_join(df, lookup_df, "key", how)
    assert "_row_salt" in get_formatted_plan(joined_df)
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))


def test_hot_key_is_distributed_across_partitions(spark, large_scale):
    df = create_skewed_df(spark, 30_000, 7, "row")
    lookup_df = spark.range(30_000).toDF("key")
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        assert largest_partition_share(df.join(lookup_df, "key", "left")) > 0.5
        assert largest_partition_share(lookup_join(df, lookup_df, "key", "left")) < 0.2
        assert (
            largest_partition_share(
                lookup_join(df.coalesce(1), lookup_df, "key", "left")
            )
            < 0.2
        )
        assert largest_partition_share(lookup_join(lookup_df, df, "key", "left")) < 0.2
        assert (
            largest_partition_share(
                join_aggregate(df, lookup_df.groupBy("key").count(), "key", df)
            )
            < 0.2
        )


def test_expand_duplicates_distributes_all_copies_across_partitions(spark, large_scale):
    weighted_df = create_local_df(
        spark, [(1, 250_001), (2, 1), (3, 0)], f"key int, {ROW_WEIGHT_COL} bigint"
    )
    expanded_df = expand_duplicates(weighted_df)
    assert_same_rows(expanded_df.groupBy("key").count(), [(1, 250_001), (2, 1)])
    assert largest_partition_share(expanded_df) < 0.5


def test_identical_weighted_rows_expand_across_partitions(spark, large_scale):
    identical_df = spark.range(6400, numPartitions=64).selectExpr(
        "1 AS key", f"2L AS {ROW_WEIGHT_COL}"
    )
    assert largest_partition_share(expand_duplicates(identical_df)) < 0.5


def test_join_and_expand_matches_plain_join(spark, any_scale):
    df = create_local_df(spark, [(1, 1), (1, 2), (2, None), (3, 1)], "a int, b int")
    lookup_a_df = create_local_df(spark, zip([1, 1, 2, None]), "a int")
    lookup_b_df = spark.range(3).selectExpr("1 b")
    weighted_lookups = {
        "a": collapse_duplicates(lookup_a_df, "a"),
        "b": collapse_duplicates(lookup_b_df, "b"),
    }
    expected = df.join(lookup_a_df, "a", "left").join(lookup_b_df, "b", "left")
    assert_same_rows(join_and_expand(df, weighted_lookups, "left"), expected)


def test_only_high_weight_rows_are_repartitioned(spark, large_scale):
    df = spark.range(4).toDF("key")
    weighted_df = create_local_df(
        spark, [(1, 250_001), (2, 10_000)], f"key bigint, {ROW_WEIGHT_COL} bigint"
    )
    joined_df = join_and_expand(df, {"key": weighted_df}, "left")
    assert_same_rows(
        joined_df.groupBy("key").count(), [(0, 1), (1, 250_001), (2, 10_000), (3, 1)]
    )
    assert largest_partition_share(joined_df) < 0.5


@pytest.mark.parametrize("group", [[], ["group"]])
@pytest.mark.parametrize("backwards", [False, True])
def test_sliced_running_aggregates_match_window_functions(
    spark, large_scale, group, backwards
):
    df = spark.range(500).selectExpr(
        "if(id % 3 > 0, 20, id % 40) AS group", "id", "nullif(hash(id) % 5, 0) AS value"
    )
    aggregates = {
        "sum": total("value"),
        "min": min_aggregate("value"),
        "max": highest("value"),
    }
    result = add_running_aggregates(
        partition_into_slices(df, group, ["id"]), group, ["id"], aggregates, backwards
    )
    window = Window.partitionBy(*group).orderBy(desc("id") if backwards else "id")
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected = df.select(
        "id", *(agg_func("value").over(window) for agg_func in (F.sum, F.min, F.max))
    )
    assert_same_rows(result.select("id", *aggregates), expected)


def test_as_of_join_finds_version_effective_at_event_time(spark, any_scale):
    rng = random.Random(3)
    keys = [1, 1, 1, 2, 3]
    versions = sorted({(rng.choice(keys), rng.randrange(10, 200)) for _ in range(150)})
    events = [
        (
            event_id,
            rng.choice([*keys, 4, None]),
            rng.choice([None, 50, rng.randrange(220)]),
        )
        for event_id in range(600)
    ]

    def find_effective_start(key, time):
        starts = (
            start
            for version_key, start in versions
            if version_key == key and start <= (time or -1)
        )
        return max(starts, default=None)

    joined_df = as_of_join(
        create_local_df(spark, events, "number int, key int, time int"),
        create_local_df(spark, versions, "key int, start int"),
        "key",
        "time",
        "start",
    )
    assert_same_rows(
        joined_df, [(*event, find_effective_start(*event[1:])) for event in events]
    )


def test_median_bounds_match_full_sort(spark):
    rng = random.Random(4)
    cents = [
        -9_999_999_999,
        -100_000,
        -1,
        0,
        99_999,
        100_000,
        100_001,
        250_000,
        9_999_999_999,
    ]
    groups = {
        key: sorted(Decimal(rng.choice(cents)) / 100 for _ in range(1 + key % 12))
        for key in range(120)
    }
    rows = [
        (key, amount) for key, amounts in groups.items() for amount in [*amounts, None]
    ]
    result = compute_median_bounds(
        create_local_df(spark, rows, "key int, amount dec(10,2)"), "key", "amount"
    )
    expected = {
        (
            key,
            len(amounts),
            amounts[(len(amounts) - 1) // 2],
            amounts[len(amounts) // 2],
        )
        for key, amounts in groups.items()
    }
    assert set(tuples(result)) == expected


def test_connected_components_of_chains_stars_and_cycles(spark):
    rng = random.Random(5)
    shuffled = rng.sample(range(1000, 1200), 200)
    components = [
        [(node, node + 1) for node in range(-100, 100)],
        list(zip(shuffled, shuffled[1:])),
        [(2500, leaf) for leaf in range(2000, 2100)],
        [(3001, 3002), (3002, 3003), (3003, 3001), (3001, 3001), (3002, 3001)],
        [(2**63 - 1, 2**63 - 2)],
    ]
    expected = []
    for edges in components:
        root, *other_nodes = sorted({node for edge in edges for node in edge})
        expected += [(node, root) for node in other_nodes]
    edges = create_local_df(
        spark, [edge for edges in components for edge in edges], "a long, b long"
    )
    assert_same_rows(find_connected_components(edges), expected)


@pytest.mark.parametrize("crowd", [0, 100, 10_000])
def test_lower_neighbours_match_pairwise_comparison(spark, large_scale, crowd):
    rng = random.Random(6)
    max_gap = 37
    groups = [0, 0, 0, 1, 2]
    events = [
        (
            rng.choice(groups),
            rng.randrange(250),
            rng.choice([5, rng.randint(-150, 150)]),
        )
        for _ in range(400)
    ]
    expected = defaultdict(set)
    for group, event_id, time in events:
        for other_group, other_id, other_time in events:
            if (
                group == other_group
                and other_id < event_id
                and abs(time - other_time) <= max_gap
            ):
                expected[event_id].add(other_id)
    df = create_local_df(spark, events + events[:50], "place int, id bigint, at bigint")
    assert_same_rows(
        find_lower_neighbours(df, ["place"], max_gap, crowd),
        [
            (event_id, min(neighbours), len(neighbours))
            for event_id, neighbours in expected.items()
        ],
    )


def test_counts_dense_neighbours_without_materializing_pairs(spark):
    num_ids = 200_000
    dense_df = spark.range(num_ids).selectExpr("0 AS place", "id", "id % 3 AS at")
    result = find_lower_neighbours(dense_df, ["place"], reach=600)
    assert result.filter("lowest = 0 AND neighbours = id").count() == num_ids - 1


def test_counts_dense_neighbours_with_two_timestamps_per_id_without_materializing_pairs(
    spark,
):
    num_ids = 20_000
    time_expr = "explode(array(id % 2 * 5000, 90000 + id % 3 * 5000)) AS at"
    result = find_lower_neighbours(
        spark.range(num_ids).selectExpr("0 place", "id", time_expr), ["place"], 600
    )
    expected = (
        "neighbours = id div 2 + id div 3 - id div 6 AND lowest = least(id % 2, id % 3)"
    )
    assert_same_rows(result.groupBy(expr(expected)).count(), [(True, num_ids - 2)])
