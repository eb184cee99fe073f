"""Relational building blocks that stay skew-safe at cluster scale.

* `top_per_group` picks one row per group with a `min`/`max` over a struct
  instead of a window: the partial aggregate runs before the shuffle, so an
  account holding a third of the ledger is reduced map-side.
* `sequence_numbers` numbers rows 1..N in a global order without a
  single-partition window: rows are dealt by ranges of their sort key,
  numbered inside each range, and shifted by the sizes of earlier ranges.
* `running_total(s)`, `neighbour` and `fill_forward` are per-group prefix
  sums or minimums, next/previous rows and last-non-null fills whose groups
  are cut into order-preserving chunks, so one hot group never lands in a
  single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fanmart.session import fresh_dir


def top_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  payload: Sequence[str], pick: str = "min") -> DataFrame:
    """One row per `keys`: the row whose `order` struct is smallest (or largest).

    `order` lists the comparison fields in priority order; `payload` columns
    are carried from the winning row.  Exact copies of a row cannot change
    the result, so callers need not deduplicate first.
    """
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    fields += [F.col(p).alias(p) for p in payload]
    agg = F.min if pick == "min" else F.max
    best = agg(F.struct(*fields)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{p}").alias(p) for p in payload])


def sequence_numbers(df: DataFrame, order: Sequence[Column], out: str = "seq", work_dir: str | None = None) -> DataFrame:
    """Number rows 1..N without gaps, ascending by `order`.

    Rows are dealt by ranges of the whole sort key, so a leading value that
    many rows share (or lack) is spread over tasks, and sorted within each
    range.  They are written once with their place in it; a place and the
    sizes of the ranges before it make the number.  `order` should tell all
    rows apart; equal rows are numbered in any order.  The table goes to
    `work_dir`, which must be shared storage (by default a new folder under the
    session's output root).
    """
    path = f"{work_dir or fresh_dir(df.sparkSession, 'numbering')}/ordered"
    # the id holds the number of the range in its upper 31 bits and the place within it in the lower 33
    df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id()) \
        .write.parquet(path)
    placed = df.sparkSession.read.parquet(path).withColumn("_range", F.shiftright("_place", 33))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # one row for each range, of which there are at most as many as shuffle partitions
    offsets = placed.groupBy("_range").agg(F.count("*").alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    number = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)) + F.col("_before") + 1
    return placed.join(F.broadcast(offsets), "_range").withColumn(out, number).select(*df.columns, out)


def _chunk_join(rows: DataFrame, table: DataFrame, group: Sequence[str]) -> DataFrame:
    cond = [rows[g].eqNullSafe(table[g]) for g in [*group, "_chunk"]]
    extra = [c for c in table.columns if c not in (*group, "_chunk")]
    return rows.join(table, cond, "left").select(rows["*"], *[table[c] for c in extra])


def running_total(df: DataFrame, group: Sequence[str], chunk: Column, order: Sequence[Column],
                  value: Column, out: str, how: str = "sum") -> DataFrame:
    """Per-group running sum (or minimum) of `value` in `order`; see `running_totals`."""
    return running_totals(df, group, chunk, order, {out: value}, how)


def running_totals(df: DataFrame, group: Sequence[str], chunk: Column, order: Sequence[Column],
                   outputs: dict[str, Column], how: str = "sum") -> DataFrame:
    """Per-group running sums (or minimums) of several values in `order`, row by row.

    `chunk` is an order-preserving coarse key inside each group (for example
    the hour of a timestamp).  Each (group, chunk) is accumulated locally;
    the chunk totals, a much smaller table, get their running offsets per
    group; the offsets join back on (group, chunk).  A group larger than
    one task can hold is therefore split across as many tasks as it has
    chunks.  All outputs share one local window, one aggregation and one
    join.  Nulls are skipped, as in SQL aggregates.
    """
    agg = F.sum if how == "sum" else F.min
    keyed = df.withColumn("_chunk", chunk)
    for i, v in enumerate(outputs.values()):
        keyed = keyed.withColumn(f"_v{i}", v)
    local_w = (Window.partitionBy(*group, "_chunk").orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = keyed
    for i in range(len(outputs)):
        local = local.withColumn(f"_local{i}", agg(f"_v{i}").over(local_w))
    totals = keyed.groupBy(*group, "_chunk").agg(*[agg(f"_v{i}").alias(f"_t{i}") for i in range(len(outputs))])
    prior = (Window.partitionBy(*group).orderBy(F.col("_chunk").asc_nulls_last())
             .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*group, "_chunk", *[agg(f"_t{i}").over(prior).alias(f"_off{i}")
                                                for i in range(len(outputs))])
    joined = _chunk_join(local, offsets, group)
    for i, out in enumerate(outputs):
        lo, off = F.col(f"_local{i}"), F.col(f"_off{i}")
        result = lo + F.coalesce(off, F.lit(0)) if how == "sum" else F.coalesce(F.least(lo, off), lo, off)
        joined = joined.withColumn(out, result)
    drop = ["_chunk"] + [f"_{k}{i}" for i in range(len(outputs)) for k in ("v", "local", "off")]
    return joined.drop(*drop)


def neighbour(df: DataFrame, group: Sequence[str], chunk: Column, order: Sequence[Column],
              cols: Sequence[str], direction: str = "next", prefix: str = "next_") -> DataFrame:
    """Values of `cols` from the next (or previous) row of the same group in `order`.

    Inside a (group, chunk) this is `lead`/`lag`; at a chunk's edge the
    value comes from the first (or last) row of the nearest non-empty chunk,
    found on the small table of per-chunk edge rows.  `order` must be
    compatible with `chunk` (rows of an earlier chunk sort first).
    """
    keyed = df.withColumn("_chunk", chunk)
    w = Window.partitionBy(*group, "_chunk").orderBy(*order)
    step = F.lead if direction == "next" else F.lag
    for c in cols:
        keyed = keyed.withColumn(f"{prefix}{c}", step(c).over(w))
    keyed = keyed.withColumn("_edge", step(F.lit(1)).over(w).isNull())
    edge_row = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in cols])
    edges = keyed.groupBy(*group, "_chunk").agg(
        (F.min(edge_row) if direction == "next" else F.max(edge_row)).alias("_e"))
    cw = Window.partitionBy(*group).orderBy(F.col("_chunk").asc_nulls_last())
    carry = edges.select(*group, "_chunk", step("_e").over(cw).alias("_carry"))
    joined = _chunk_join(keyed, carry, group)
    for c in cols:
        joined = joined.withColumn(f"{prefix}{c}", F.when(F.col("_edge"), F.col(f"_carry.{c}"))
                                   .otherwise(F.col(f"{prefix}{c}")))
    return joined.drop("_chunk", "_edge", "_carry")


def fill_forward(df: DataFrame, group: Sequence[str], chunk: Column, order: Sequence[Column],
                 cols: Sequence[str], prefix: str = "filled_") -> DataFrame:
    """For each row, the latest non-null value of each of `cols` at or before it in its group.

    Within a (group, chunk) this is `last(..., ignorenulls)`; values missing
    there come from the latest earlier chunk holding one, found on the
    small table of per-chunk last values.
    """
    keyed = df.withColumn("_chunk", chunk)
    w = (Window.partitionBy(*group, "_chunk").orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    for c in cols:
        keyed = keyed.withColumn(f"{prefix}{c}", F.last(c, ignorenulls=True).over(w))
    ordering = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    lasts = keyed.groupBy(*group, "_chunk").agg(
        *[F.max(F.when(F.col(c).isNotNull(), F.struct(*ordering, F.col(c).alias("v")))).alias(f"_l_{c}")
          for c in cols])
    cw = (Window.partitionBy(*group).orderBy(F.col("_chunk").asc_nulls_last())
          .rowsBetween(Window.unboundedPreceding, -1))
    carry = lasts.select(*group, "_chunk", *[F.last(F.col(f"_l_{c}.v"), ignorenulls=True).over(cw).alias(f"_c_{c}")
                                            for c in cols])
    joined = _chunk_join(keyed, carry, group)
    for c in cols:
        joined = joined.withColumn(f"{prefix}{c}", F.coalesce(F.col(f"{prefix}{c}"), F.col(f"_c_{c}")))
    return joined.drop("_chunk", *[f"_c_{c}" for c in cols])
