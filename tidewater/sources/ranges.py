"""Parallel reads of a table in key ranges of about equal size.

Ranges of equal width leave most rows to a few readers when keys are spread unevenly.
Here a histogram of the key decides where ranges end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Cells of the histogram per range: more cells even out ranges further.
CELLS = 16


def _cells(bounds: list[int]):
    """Count keys per cell: each bound is a cell of its own, and so is each gap between
    bounds. A key that holds many rows is a bound, so it never weighs on its neighbours."""
    places = np.array(bounds, np.int64)

    def count(batches):
        for batch in batches:
            keys = batch.column(0).to_numpy()
            cells = np.searchsorted(places, keys, "left") + np.searchsorted(places, keys, "right")
            order = np.argsort(cells, kind="stable")
            found, first, rows = np.unique(cells[order], return_index=True, return_counts=True)
            if len(found):
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.minimum.reduceat(keys[order], first)), pa.array(
                    np.maximum.reduceat(keys[order], first)), pa.array(rows)], ["cell", "first", "last", "rows"])

    return count


def join_cells(cells: list[tuple[int, int, int]], most: int) -> list[tuple[int, int]]:
    """Join neighbouring ``(first, last, rows)`` into at most ``most`` key ranges whose
    largest has as few rows as possible."""

    def joined(limit: int) -> list[tuple[int, int]]:
        ranges, held = [], limit
        for first, last, rows in cells:
            if held + rows > limit or not ranges:
                ranges, held = [*ranges, (first, last)], 0
            ranges[-1] = (ranges[-1][0], last)
            held += rows
        return ranges

    low, high = 1, sum(rows for *_, rows in cells) or 1
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if len(joined(middle)) <= most else (middle + 1, high)
    return joined(low)


def balanced_ranges(df: DataFrame, key: str, most: int = 64) -> list[tuple[int, int]]:
    """At most ``most`` ranges ``(first, last)`` of an integer key, ends included, in order.

    They don't overlap and hold every row that has a key. None has more than twice the
    even share of the rows, unless all of them have the same key. Only the key column is
    read, and the histogram has a fixed size.
    """
    keys = df.select(F.col(key).cast("bigint").alias("key")).where("key IS NOT NULL")
    steps = [i / (most * CELLS) for i in range(most * CELLS + 1)]
    bounds = keys.agg(F.percentile_approx("key", steps, 20 * most * CELLS)).first()[0]
    if not bounds:
        return []
    cells = keys.mapInArrow(_cells(sorted(set(bounds))), "cell long, first long, last long, rows long").groupBy("cell").agg(
        F.min("first"), F.max("last"), F.sum("rows")).orderBy("cell").collect()
    return join_cells([tuple(c)[1:] for c in cells], most)


def range_conditions(key: str, ranges: list[tuple[int, int]]) -> list[str]:
    """One SQL condition per range, to send to the database with each read (the
    ``predicates`` of a JDBC read, for instance)."""
    return [f"{key} BETWEEN {first} AND {last}" for first, last in ranges]
