"""Temporal neighbour search: for each ID, find lower IDs with an event close to one of its own.

Small groups compare nearby events pairwise. The number of pairs is quadratic in the group size, so
large groups use a segment tree to count neighbours without enumerating them:

- Time is split into nested cells whose lengths are powers of two (dyadic intervals).
- An event is recorded as a *point* in every cell that contains it.
- The time within `reach` of an ID's events is decomposed into a minimal set of cells, its *cover*.

A point and a cover share exactly one cell if they are in range, and none otherwise, so a running
count in ID order within each cell gives the result. This counts events rather than IDs, which is
equivalent only for IDs with a single event. Multi-event IDs (flagged `roams`) are compared using
bitmaps with one bit per ID instead: a running bitwise OR gives the IDs in range of each event,
and the union over an ID's events counts each neighbour once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_if, expr, greatest, lag, lit

from forecourt.operators.joins import lookup_join
from forecourt.operators.keys import bit_mask_sql
from forecourt.operators.running import (
    partition_into_slices,
    min_aggregate,
    add_running_aggregates,
    total,
)
from forecourt.runtime.frames import union_all
from forecourt.runtime.scratch import checkpoint, checkpoint_with_metrics
from forecourt.runtime.sizing import get_shuffle_partitions

LARGE_GROUP_THRESHOLD = 64

# Number of 64-bit words per bitmap. Each bitmap covers a block of consecutive multi-event IDs.
_WORDS_PER_BLOCK = 32
_IDS_PER_BLOCK = 64 * _WORDS_PER_BLOCK


def _period_sql(time_col: str, reach: int) -> str:
    return f"({time_col} - pmod({time_col}, {reach})) div {reach}"


def _find_neighbours_pairwise(
    events_df: DataFrame, group_cols: list[str], reach: int
) -> DataFrame:
    """Find neighbours in small groups with a self-join, skipping pairs where both have `roams`."""
    adjacent_periods_sql = "explode(sequence(period - 1, period + 1)) AS period"
    other_events_df = events_df.selectExpr(
        *group_cols,
        "id other",
        "at other_at",
        "roams other_roams",
        adjacent_periods_sql,
    )
    return (
        lookup_join(events_df, other_events_df, [*group_cols, "period"])
        .filter(
            f"other < id AND abs(at - other_at) <= {reach} AND NOT (roams AND other_roams)"
        )
        .groupBy("id")
        .agg(expr("min(other) AS lowest"), expr("count(DISTINCT other) AS neighbours"))
    )


def _build_point_cells(
    points_df: DataFrame, bounds_df: DataFrame, group_cols: list[str]
) -> DataFrame:
    levels_df = lookup_join(points_df, bounds_df, [*group_cols, "period"]).selectExpr(
        "*", "explode(sequence(0, depth)) AS level"
    )
    return levels_df.selectExpr(
        "*", "shiftright(at - first, level) AS cell", "false AS is_cover"
    )


def _build_cover_cells(
    events_df: DataFrame, bounds_df: DataFrame, group_cols: list[str], reach: int
) -> DataFrame:
    previous_time = lag("at").over(Window.partitionBy(*group_cols, "id").orderBy("at"))
    intervals_df = events_df.withColumns(
        {
            "start": greatest(col("at") - reach, previous_time + reach + 1),
            "stop": col("at") + reach,
        }
    ).withColumn(
        "period",
        expr(
            f"explode(sequence({_period_sql('start', reach)}, {_period_sql('stop', reach)}))"
        ),
    )
    # At each level the interval fully contains the cells in [`low`, `high`). The two boundary cells
    # belong to the cover unless they merge with a sibling into a parent cell at the next level.
    return (
        lookup_join(intervals_df, bounds_df, [*group_cols, "period"])
        .filter("start <= last AND stop >= first")
        .selectExpr("*", "explode(sequence(0, depth)) AS level")
        .selectExpr(
            "*",
            "-shiftright(first - greatest(start, first), level) AS low",
            "shiftright(if(stop < last, stop - first + 1, shiftleft(1L, depth)), level) AS high",
        )
        .filter("low < high")
        .selectExpr(
            "*",
            "explode(array(if(low % 2 = 1, low, null), if(high % 2 = 1, high - 1, null))) AS cell",
            "true AS is_cover",
        )
        .filter("cell IS NOT NULL")
    )


def _count_neighbours_by_range(
    events_df: DataFrame, group_cols: list[str], reach: int
) -> DataFrame:
    points_df = events_df.filter("is_point")
    bounds_df = checkpoint(
        points_df.groupBy(*group_cols, "period")
        .agg(expr("min(at) AS first"), expr("max(at) AS last"))
        .selectExpr("*", "if(first = last, 0, length(bin(last - first))) AS depth")
    )
    cell_cols = [*group_cols, "period", "level", "cell"]
    order_cols = ["id", "is_cover"]
    columns = [*cell_cols, *order_cols, "is_point"]
    entries_df = _build_point_cells(points_df, bounds_df, group_cols).select(*columns)
    entries_df = entries_df.union(
        _build_cover_cells(events_df, bounds_df, group_cols, reach).select(*columns)
    )
    aggregates = {
        "covers": total(expr("int(is_cover)")),
        "points": total(expr("int(NOT is_cover)")),
        "lowest_cover": min_aggregate(expr("if(is_cover, id, null)")),
        "lowest_point": min_aggregate(expr("if(is_cover, null, id)")),
    }
    return (
        add_running_aggregates(
            partition_into_slices(entries_df, cell_cols, order_cols),
            cell_cols,
            order_cols,
            aggregates,
        )
        .filter("NOT (is_cover AND is_point)")
        .selectExpr(
            "id",
            "if(is_cover, lowest_point, lowest_cover) AS lowest",
            "if(is_cover, points, covers) AS neighbours",
        )
        .filter("neighbours > 0")
    )


def _build_sweep_entries(
    events_df: DataFrame, group_cols: list[str], reach: int
) -> DataFrame:
    """Build sweep-line entries for each pair of ID blocks in a period.

    The lower block supplies the events and the other supplies the queries (`asks`). An event's
    range covers its own period, the start of the next and the end of the previous one. Periods are
    therefore swept in both directions, and a query sorts just after the last event in its range.
    """
    sweep_cols = [*group_cols, "period", "direction"]
    members_df = events_df.selectExpr(
        "*", "explode(array(1, -1)) AS direction", "false AS asks"
    )
    queries_df = events_df.selectExpr(
        "*", "explode(array(-1, 0, 1)) AS ahead", "true AS asks"
    ).withColumns(
        {"period": expr("period + ahead"), "direction": expr("if(ahead < 0, -1, 1)")}
    )
    members_df = members_df.withColumn("block", expr(f"number div {_IDS_PER_BLOCK}"))
    queries_df = queries_df.drop("ahead").withColumn(
        "asking_block", expr(f"number div {_IDS_PER_BLOCK}")
    )
    return (
        lookup_join(
            members_df,
            queries_df.select(*sweep_cols, "asking_block").distinct(),
            sweep_cols,
        )
        .unionByName(
            lookup_join(
                queries_df,
                members_df.select(*sweep_cols, "block").distinct(),
                sweep_cols,
            )
        )
        .filter("block <= asking_block")
        .withColumn("position", expr(f"direction * at + if(asks, {reach}, 0)"))
    )


def _count_neighbours_by_bitmap(
    events_df: DataFrame, group_cols: list[str], reach: int
) -> DataFrame:
    """Count the distinct lower neighbours among multi-event IDs, per bitmap block."""
    ids_df = partition_into_slices(events_df.select("id").distinct(), [], ["id"])
    id_index_df = add_running_aggregates(
        ids_df, [], ["id"], {"number": total(lit(1))}
    ).fillna(0, "number")
    indexed_df = checkpoint(
        lookup_join(events_df, id_index_df.select("id", "number"), "id")
    )
    sweep_window = (
        Window.partitionBy(*group_cols, "period", "direction", "block", "asking_block")
        .orderBy("position", "asks")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_exprs = {"lowest": expr("min(if(asks, NULL, id))").over(sweep_window)}
    count_exprs = []
    for word in range(_WORDS_PER_BLOCK):
        running_exprs[f"word_{word}"] = expr(f"bit_or(if(word = {word}, bit, 0))").over(
            sweep_window
        )
        bit_offset = f"(number - block * {_IDS_PER_BLOCK} - {64 * word})"
        lower_ids_mask = f"if({bit_offset} >= 64, -1, ~shiftleft(-1L, int(greatest({bit_offset}, 0))))"
        count_exprs.append(f"bit_count(bit_or(word_{word}) & {lower_ids_mask})")
    return (
        _build_sweep_entries(
            indexed_df.repartition(get_shuffle_partitions(events_df), "id"),
            group_cols,
            reach,
        )
        .selectExpr(
            "*",
            f"number div 64 % {_WORDS_PER_BLOCK} word",
            f"if(asks, 0, {bit_mask_sql('number')}) bit",
        )
        .withColumns(running_exprs)
        .filter("asks AND lowest < id")
        .groupBy("id", "number", "block")
        .agg(
            expr("min(lowest) AS lowest"),
            expr(f"bigint({' + '.join(count_exprs)}) AS neighbours"),
        )
        .drop("number", "block")
    )


def find_lower_neighbours(
    events_df: DataFrame,
    group_cols: Sequence[str],
    reach: int,
    large_group_threshold: int = LARGE_GROUP_THRESHOLD,
) -> DataFrame:
    """Return `id`, `lowest` and `neighbours` for each ID that has a lower ID as a neighbour.

    `events_df` has the group columns, an integer `id` and an integer time `at`, all non-null. Two
    IDs are neighbours if they have events in the same group at most `reach` apart. Groups of more
    than `large_group_threshold` events avoid pairwise comparison, which does not change the result.
    """
    group_cols = list(group_cols)
    multi_id_groups_df = (
        events_df.groupBy(*group_cols)
        .agg(
            expr(f"count(*) > {large_group_threshold} AS crowded"),
            expr("min(id) < max(id) AS shared"),
        )
        .filter("shared")
        .drop("shared")
    )
    # Keep only an ID's first and last event per period, as their ranges cover those of the rest.
    candidates_df, metrics = checkpoint_with_metrics(
        lookup_join(events_df, multi_id_groups_df, group_cols)
        .groupBy(
            *group_cols, "crowded", "id", expr(f"{_period_sql('at', reach)} AS period")
        )
        .agg(expr("explode(array_distinct(array(min(at), max(at)))) AS at")),
        crowds=count_if("crowded"),
    )
    if not metrics["crowds"]:
        return _find_neighbours_pairwise(
            candidates_df.withColumn("roams", lit(False)), group_cols, reach
        )

    id_flags_df = candidates_df.groupBy("id").agg(
        expr("bool_or(crowded) AND count(*) = 1 AS is_point"),
        expr("bool_or(crowded) AND count(*) > 1 AS roams"),
    )
    candidates_df, metrics = checkpoint_with_metrics(
        lookup_join(candidates_df, id_flags_df, "id"), roams=count_if("roams")
    )
    partial_results = [
        _find_neighbours_pairwise(
            candidates_df.filter("NOT crowded"), group_cols, reach
        ),
        _count_neighbours_by_range(candidates_df.filter("crowded"), group_cols, reach),
    ]
    if metrics["roams"]:
        partial_results.append(
            _count_neighbours_by_bitmap(
                candidates_df.filter("roams"), group_cols, reach
            )
        )
    return (
        union_all(partial_results)
        .groupBy("id")
        .agg(expr("min(lowest) AS lowest"), expr("sum(neighbours) AS neighbours"))
    )
