"""The user dimension through time: one row per version of a user.

Current versions and those closed by each snapshot are separate parts of the
history table.  Applying a snapshot reads and writes the current part only, so
the cost of a day does not grow with the years behind it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanmart.sources.store import TableStore

HISTORY = "dim_user_history"
CURRENT = "current"


def version_changes(current: DataFrame, snapshot: DataFrame, date: dt.date, key: str = "user_id") -> DataFrame:
    """The versions that are current before a snapshot, and what it makes of them.

    `current` has the columns of `snapshot`, `valid_from` and `valid_to`.  A
    version stays as it is if the snapshot has the same row (null equals null,
    text compares exactly).  Otherwise it is closed with `valid_to` = `date`, and
    the snapshot's row, if any, opens a new version from that date.
    """
    columns = [c for c in snapshot.columns if c != key]
    day = F.lit(date.isoformat()).cast("date")
    old = current.select(key, F.struct(*columns).alias("_old"), "valid_from")
    # the greatest row stands for a key that the snapshot repeats, so no key gets two current versions
    new = snapshot.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(F.struct(*columns)).alias("_new"))

    def version(row: str, start, end):
        return F.struct(F.col(row).alias("row"), start.alias("valid_from"), end.cast("date").alias("valid_to"))

    closed = F.when(F.col("_old").isNotNull(), version("_old", F.col("valid_from"), day))
    opened = F.when(F.col("_new").isNotNull(), version("_new", day, F.lit(None)))
    same = F.col("_old").isNotNull() & F.col("_new").isNotNull() & F.col("_old").eqNullSafe(F.col("_new"))
    versions = F.when(same, F.array(version("_old", F.col("valid_from"), F.lit(None)))).otherwise(F.array_compact(F.array(closed, opened)))
    return old.join(new, key, "full").select(key, F.explode(versions).alias("_v")).select(
        *[F.col(c) if c == key else F.col(f"_v.row.{c}").alias(c) for c in snapshot.columns], "_v.valid_from", "_v.valid_to")


def apply_snapshot(store: TableStore, snapshot: DataFrame, date: dt.date, table: str = HISTORY, key: str = "user_id") -> DataFrame:
    """Merge the dimension as it was on `date` into its history; returns the whole history.

    Snapshots are applied in the order of their dates.  One that was applied
    before changes nothing; the latest may be sent again with corrections and
    then replaces what it brought.  An older snapshot that was never applied is
    refused, because the versions around it are already fixed.
    """
    log = f"{table}_snapshots"
    applied = [r[0] for r in store.read(log).collect()] if store.exists(log) else []
    if date in applied and date < max(applied):
        return store.read(table)
    if applied and date < max(applied):
        raise ValueError(f"snapshot of {date} comes after that of {max(applied)}")
    this, fields = date.isoformat(), snapshot.schema.simpleString()[7:-1]
    before = store.spark.createDataFrame([], f"{fields},valid_from:date,valid_to:date")
    if {CURRENT, this} & set(store.parts(table)):
        # what this snapshot closed is open again, and what it opened is gone
        before = store.read(table, [CURRENT, this]).where(F.col("valid_from") < F.lit(this).cast("date"))
    changes = version_changes(before, snapshot, date, key)
    part = F.coalesce(F.col("valid_to").cast("string"), F.lit(CURRENT))
    history = store.write_parts(table, changes, part, [key], replaced=[CURRENT, this])
    if date not in applied:
        store.append(log, store.spark.createDataFrame([(date,)], "date date"))
    return history
