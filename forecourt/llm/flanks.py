"""Find the exact byte boundaries of duplicate spans by comparing the flanks of matching cores.

A flank is the context before or after a core. Windows around matching cores are duplicates if they
include the same bytes from both flanks. Rows are sorted by core and one flank, then compared in
slices of bounded size. A high-frequency core spans many slices, but a window can have a duplicate
in another slice only if it matches a boundary row of its own slice on the sorted flank. Only those
windows enter a second pass, sorted by the other flank. The few that remain unresolved are then
counted individually in a Spark aggregation.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from forecourt.llm.execution import Batches, iter_batch_rows, map_batches, materialize
from forecourt.runtime.frames import union_all

_SIDES = ("before", "after")
_COLUMNS = """
    core long, width int, before binary, after binary, copies long, text_id long, anchor int,
    settled boolean
"""


class _Flanks(NamedTuple):
    """Adjacent windows that occur `copies` times. If unique, `text_id` and `anchor` locate them."""

    core: int
    width: int
    before: bytes
    after: bytes
    copies: int
    text_id: int
    anchor: int

    def windows(self) -> list[tuple[bytes, bytes]]:
        _, width, before, after, *_ = self
        before_sizes = range(width - len(after), len(before) + 1)
        return [(before[:size], after[: width - size]) for size in before_sizes]

    def narrowed(self, windows: list[tuple[bytes, bytes]]) -> "_Flanks":
        return self._replace(before=windows[-1][0], after=windows[0][1])


def _compare_core_windows(
    rows: list[_Flanks], boundary_rows: list[_Flanks], side: int
) -> Iterator[tuple]:
    """Yield one core's runs of unique windows, marked `settled`, and its unresolved windows."""
    if not boundary_rows and all(row.copies > 1 for row in rows):
        return
    flanks = [getattr(boundary_row, _SIDES[side]) for boundary_row in boundary_rows]
    boundary_prefixes = {
        flank[:size] for flank in flanks for size in range(len(flank) + 1)
    }
    windows = [row.windows() for row in rows]
    counts = Counter()
    for row, row_windows in zip(rows, windows):
        counts.update(row_windows * min(row.copies, 2))

    def classify_window(window: tuple[bytes, bytes]) -> str:
        if window[side] in boundary_prefixes:
            return "open"
        return "unique" if counts[window] == 1 else "repeated"

    for row, row_windows in zip(rows, windows):
        for status, run in groupby(row_windows, classify_window):
            if status == "unique":
                yield *row.narrowed(list(run)), True
            elif status == "open" and side == 0:
                yield *row.narrowed(list(run)), False
            elif status == "open":
                for window in run:
                    if copies := counts.pop(window, 0):
                        yield *row.narrowed([window])._replace(copies=copies), False


def _compare_slices(side: int, slice_rows: int, batches: Batches) -> Iterator[Iterable]:
    for batch in batches:
        for start in range(0, len(batch), slice_rows):
            rows = list(
                map(_Flanks._make, iter_batch_rows(batch.slice(start, slice_rows)))
            )
            results = []
            for core, group in groupby(rows, attrgetter("core")):
                boundary_rows = [row for row in (rows[0], rows[-1]) if row.core == core]
                results += _compare_core_windows(list(group), boundary_rows, side)
            yield zip(*results)


def _merge_duplicate_flanks(flanks: DataFrame) -> DataFrame:
    return flanks.groupBy("core", "width", *_SIDES).agg(
        F.sum("copies").alias("copies"),
        F.min("text_id").alias("text_id"),
        F.min("anchor").alias("anchor"),
    )


def window_starts(flanks: DataFrame) -> DataFrame:
    """Return each row's `text_id` and its range of window start offsets, [`first`, `stop`)."""
    return flanks.selectExpr(
        "text_id",
        "anchor - length(before) AS first",
        "anchor + length(after) - width + 1 AS stop",
    )


def find_unique_windows(flanks: DataFrame, slice_rows: int) -> DataFrame:
    """Return the windows that occur exactly once, in the format of `window_starts`."""
    flanks = flanks.withColumn("copies", lit(1))
    unique_dfs = []
    for side in range(len(_SIDES)):
        sort_cols = "core", _SIDES[side], _SIDES[1 - side]
        sorted_df = (
            _merge_duplicate_flanks(flanks)
            .repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
        )
        classified_df = materialize(
            map_batches(sorted_df, partial(_compare_slices, side, slice_rows), _COLUMNS)
        )
        unique_dfs.append(classified_df.filter("settled"))
        flanks = classified_df.filter("NOT settled")
    unique_dfs.append(_merge_duplicate_flanks(flanks).filter("copies = 1"))
    return union_all(map(window_starts, unique_dfs))
