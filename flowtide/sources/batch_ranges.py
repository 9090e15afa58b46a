"""Sets of batch ids as sorted lists of ranges ``[first, last]``, both included.

Batches are numbered in a row, so a few ranges name thousands of them, exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Ranges = list[list[int]]
# Ranges with up to this many ids between them are near each other.
NEAR = 100


def ranges_of(ids: DataFrame) -> Ranges:
    """The ranges that make up the ``batch_id`` values of ``ids``; only the ends of ranges reach the driver."""
    kinds = [F.struct((F.col("batch_id") + step).alias("batch_id"), F.lit(step).alias("step")) for step in (0, 1, -1)]
    marks = ids.select("batch_id").distinct().select(F.inline(F.array(*kinds))).groupBy("batch_id")
    flags = marks.agg(*[F.bool_or(F.col("step") == step).alias(name) for step, name in ((0, "here"), (1, "follows"), (-1, "leads"))])
    ends = flags.filter("here AND NOT (follows AND leads)").collect()
    return [list(pair) for pair in zip(*(sorted(r["batch_id"] for r in ends if not r[name]) for name in ("follows", "leads")))]


def joined(*several: Ranges) -> Ranges:
    found: Ranges = []
    for first, last in sorted(r for ranges in several for r in ranges):
        if found and first <= found[-1][1] + 1:
            found[-1] = [found[-1][0], max(found[-1][1], last)]
        else:
            found.append([first, last])
    return found


def without(ranges: Ranges, removed: Ranges) -> Ranges:
    found, removed, at = [], joined(removed), 0
    for first, last in joined(ranges):
        while at < len(removed) and removed[at][1] < first:
            at += 1
        while at < len(removed) and removed[at][0] <= last and first <= last:
            low, high = removed[at]
            if first < low:
                found.append([first, low - 1])
            first = high + 1
            at += high <= last
        if first <= last:
            found.append([first, last])
    return found


def common(one: Ranges, other: Ranges) -> Ranges:
    return without(one, without(one, other))


def overlap(one: Ranges, other: Ranges) -> bool:
    return bool(common(one, other))


def single(ids) -> Ranges:
    return joined([[int(i), int(i)] for i in ids])


def is_in(ranges: Ranges, column: str = "batch_id") -> Column:
    """Whether the column's value lies in one of the ranges; never null for values that aren't.

    Ranges with few ids between them are tested as one, without these ids, so that a
    table with thousands of gaps in its numbers needs no condition for each.
    """
    alone = [a for a, b in ranges if a == b]
    spans: Ranges = []
    between: list[int] = []
    for first, last in ranges:
        if first < last and spans and first - spans[-1][1] <= NEAR:
            between.extend(range(spans[-1][1] + 1, first))
            spans[-1] = [spans[-1][0], last]
        elif first < last:
            spans.append([first, last])
    inside = " OR ".join(f"{column} BETWEEN {a} AND {b}" for a, b in spans)
    if between:
        inside = f"({inside}) AND {column} NOT IN ({','.join(map(str, between))})"
    listed = f"{column} IN ({','.join(map(str, alone))})" if alone else ""
    return F.expr(" OR ".join(f"({test})" for test in (listed, inside) if test) or "false")
