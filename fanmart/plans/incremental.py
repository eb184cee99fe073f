"""Refreshing the metrics mart from a new ledger batch without rereading history.

The state kept between refreshes is small relative to the ledger: the
mergeable per-pair and per-user summaries of `fanmart.plans.summaries` and
the set of transaction ids already applied.  A refresh drops ids already
seen, summarises only the new rows, merges the summaries, and rebuilds the
numbered mart from them; the result equals a full rebuild over all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanmart.plans.marts import metric_rows_from_summaries
from fanmart.plans.summaries import id_month, merge_pair_summaries, pair_summary, seen_ids, users_from_pairs
from fanmart.sources.raw import normalize_missing
from fanmart.sources.store import TableStore

#: One row with `version`, the number of batches applied; writing it makes a batch's sums and ids visible together.
STATE = "metrics_state"


def applied_batches(store: TableStore) -> int:
    return store.read(STATE).first()["version"] if store.exists(STATE) else 0


def stored_pairs(store: TableStore) -> DataFrame:
    """The summaries of all batches applied so far."""
    return store.read(f"metrics_pairs_{applied_batches(store)}")


def apply_batch(store: TableStore, batch: DataFrame) -> None:
    """Fold a ledger batch into the stored summaries; ids already applied are skipped.

    Sums and ids are written under the next version's names, which nothing
    reads before the version itself is written.  A batch that is stopped at
    any point can therefore be applied again.  Every batch adds its own table
    of ids, partitioned by filing month and joined on (month, id), so dynamic
    partition pruning reads only the months the batch touches.
    """
    version = applied_batches(store)
    rows = normalize_missing(batch).withColumn("id_month", id_month(F.col("transaction_timestamp")))
    for earlier in range(1, version + 1):
        rows = rows.join(store.read(f"metrics_ids_{earlier}"), ["id_month", "id"], "left_anti")
    rows = rows.drop("id_month").distinct()
    pairs = pair_summary(rows)
    if version:
        pairs = merge_pair_summaries(store.read(f"metrics_pairs_{version}"), pairs)
    store.write(f"metrics_pairs_{version + 1}", pairs)
    store.write(f"metrics_ids_{version + 1}", seen_ids(rows), partition_by=["id_month"])
    store.write(STATE, store.spark.range(version + 1, version + 2).select(F.col("id").alias("version")))


def refresh_user_metrics(store: TableStore, batch: DataFrame, dim: DataFrame, countries: DataFrame,
                         rates: DataFrame) -> DataFrame:
    """Apply `batch`, then replace the user_metrics table from the merged summaries."""
    from fanmart.sources.staging import write_user_metrics

    apply_batch(store, batch)
    pairs = stored_pairs(store)
    rows = metric_rows_from_summaries(dim, countries, pairs, users_from_pairs(pairs), rates)
    return write_user_metrics(rows, store)
