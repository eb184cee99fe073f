"""Joining points in time to the closed intervals that contain them.

Spark plans a join on `ts BETWEEN start AND end` alone as a nested loop.  Here
every well-formed interval is covered with blocks of days and joined on the
block, with the exact bounds checked afterwards.  Blocks are 1, 16, 256, ... days
long and each interval takes the shortest that cover it with at most 17, so an
interval without a practical end costs no more rows than a short one.  Points
are looked up once for each block length in use, which is one for a table of
short intervals.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest number of blocks that are broadcast; above it the join shuffles on the block.
BROADCAST_ROW_LIMIT = 2_000_000
#: A block of one length holds two to this power blocks of the length before.
STEP_BITS = 4
#: Enough lengths for all days that a timestamp can name.
SIZES = tuple(range(0, 24, STEP_BITS))


def well_formed(start: Column, end: Column) -> Column:
    """Both bounds present and start <= end."""
    return start.isNotNull() & end.isNotNull() & (start <= end)


def _block(ts: Column, size: int) -> Column:
    """Number of the block of 2^size days that holds a timestamp."""
    return F.shiftright(F.unix_date(ts.cast("date")), size)


def block_size(start: Column, end: Column) -> Column:
    """The smallest of SIZES whose blocks cover an interval with at most 17 of them."""
    few = [F.when(_block(end, size) - _block(start, size) <= 1 << STEP_BITS, size) for size in SIZES]
    return F.coalesce(*few, F.lit(SIZES[-1]))


@dataclass(frozen=True)
class Blocks:
    """Intervals by block: for each size in use a table with one row per interval and block (`_block`)."""

    tables: dict[int, DataFrame]

    @classmethod
    def of(cls, intervals: DataFrame, start: str, end: str, broadcast: bool | None = None) -> Blocks:
        """Cover the well-formed intervals; the tables are broadcast if their checked size allows it."""
        s, e = F.col(start), F.col(end)
        sized = intervals.where(well_formed(s, e)).withColumn("_size", block_size(s, e))
        # an interval has at most 17 blocks, so the number of intervals bounds what is sent
        counts = {r["_size"]: r["count"] for r in sized.groupBy("_size").count().collect()} or {0: 0}
        if broadcast is None:
            broadcast = (2 + (1 << STEP_BITS)) * sum(counts.values()) <= BROADCAST_ROW_LIMIT
        tables = {size: sized.where(F.col("_size") == size).drop("_size").withColumn(
            "_block", F.explode(F.sequence(_block(s, size), _block(e, size)))) for size in sorted(counts)}
        return cls({size: F.broadcast(t) if broadcast else t for size, t in tables.items()})

    def join(self, points: DataFrame, ts: str, matches, how: str) -> list[DataFrame]:
        """For each size, the points joined to the intervals of their block for which `matches(point, interval)` holds."""
        joined = [points.join(table, (_block(points[ts], size) == table["_block"]) & matches(points, table), how)
                  for size, table in self.tables.items()]
        return joined if how == "left_anti" else [j.drop("_block") for j in joined]


def containment_join(points: DataFrame, ts: str, intervals: DataFrame, start: str, end: str,
                     how: str = "inner", broadcast: bool | None = None, same: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Pair each point with every interval with start <= ts <= end (both ends included).

    `same` names pairs of columns, of the point and of the interval, that must
    be equal too.
    Intervals with a null bound or start > end match nothing.  A point in
    several overlapping intervals pairs with each.  `how` is "inner" or
    "left" (points without a match kept once, interval columns null).
    `broadcast` forces or forbids sending the intervals to every task.
    """
    blocks = Blocks.of(intervals, start, end, broadcast)

    def inside(p: DataFrame, i: DataFrame) -> Column:
        equal = [p[own] == i[other] for own, other in same]
        return reduce(Column.__and__, equal, (i[start] <= p[ts]) & (p[ts] <= i[end]))

    if how == "left" and len(blocks.tables) == 1:
        return blocks.join(points, ts, inside, "left")[0]
    paired = reduce(DataFrame.unionByName, blocks.join(points, ts, inside, "inner"))
    if how == "inner":
        return paired
    unmatched = points
    for size, table in blocks.tables.items():
        unmatched = Blocks({size: table}).join(unmatched, ts, inside, "left_anti")[0]
    return paired.unionByName(unmatched, allowMissingColumns=True)
