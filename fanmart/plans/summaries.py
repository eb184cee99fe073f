"""Mergeable ledger summaries behind the metrics mart.

`pair_summary` holds, per (user_id, token_code), each conditional sum the
mart needs as a (sum, count of non-null terms) pair, so a total is null
exactly when no non-null term exists.  `users_from_pairs` holds, per user, the
first transaction and the last deposit as comparable structs.  Both are
computed with one aggregation each, and two summaries of disjoint batches
merge by adding sums and counts and taking the min or max struct, which is
what the incremental refresh relies on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanmart.functions.expressions import BUY, DEPOSIT, SELL, TRADE_TYPES, WITHDRAWAL, quantity_if_type

SUM_TERMS = ("d", "b", "s", "w", "tb", "ts")


def _terms(kind: Column, qty: Column) -> dict[str, Column]:
    trade = kind.isin(*TRADE_TYPES)
    return {
        "d": quantity_if_type(kind, DEPOSIT, qty),
        "b": quantity_if_type(kind, BUY, qty),
        "s": quantity_if_type(kind, SELL, qty),
        "w": quantity_if_type(kind, WITHDRAWAL, qty),
        # the traded-volume sides only see buy and sell rows
        "tb": F.when(trade, quantity_if_type(kind, BUY, qty)),
        "ts": F.when(trade, quantity_if_type(kind, SELL, qty)),
    }


def pair_summary(tx: DataFrame) -> DataFrame:
    """Per (user_id, token_code): sums, non-null term counts, and the pair's
    first transaction and last deposit (see `users_from_pairs`).

    `tx` must hold no copies.  The ledger is reduced once; per-user values come
    from this much smaller table.
    """
    terms = _terms(F.col("transaction_type"), F.col("quantity"))
    aggs = []
    for name, term in terms.items():
        aggs += [F.sum(term).cast("long").alias(f"{name}_sum"), F.count(term).alias(f"{name}_n")]
    return tx.groupBy("user_id", "token_code").agg(*aggs, *_first_last())


def merge_pair_summaries(a: DataFrame, b: DataFrame) -> DataFrame:
    """Summary of the union of two disjoint batches."""
    cols = [c for n in SUM_TERMS for c in (f"{n}_sum", f"{n}_n")]
    return a.unionByName(b).groupBy("user_id", "token_code").agg(
        *[F.sum(c).cast("long").alias(c) for c in cols],
        F.min("first").alias("first"), F.max("last_deposit").alias("last_deposit"))


def users_from_pairs(pairs: DataFrame) -> DataFrame:
    """Per user: first transaction and last deposit over all the user's pairs."""
    return pairs.groupBy("user_id").agg(F.min("first").alias("first"), F.max("last_deposit").alias("last_deposit"))


def _total(name: str) -> Column:
    return F.when(F.col(f"{name}_n") > 0, F.col(f"{name}_sum"))


def totals_from_pairs(pairs: DataFrame) -> DataFrame:
    """Token totals by type (null when no non-null term) from a pair summary."""
    return pairs.select("user_id", "token_code", _total("d").alias("total_deposits"),
                        _total("b").alias("total_buys"), _total("s").alias("total_sells"),
                        _total("w").alias("total_withdrawals"))


def traded_from_pairs(pairs: DataFrame) -> DataFrame:
    """Traded volume per pair that has buy or sell rows."""
    has_trades = (F.col("tb_n") + F.col("ts_n")) > 0
    return pairs.where(has_trades).select("user_id", "token_code",
                                          (_total("tb") + _total("ts")).alias("traded_quantity"))


FIRST_FIELDS = ["id", "transaction_timestamp", "transaction_type", "token_code", "quantity", "unit_price_chz"]


def _first_last():
    ts = F.col("transaction_timestamp")
    first = F.struct(ts.isNull().alias("_late"), ts.alias("transaction_timestamp"), F.col("id"),
                     *[F.col(c) for c in FIRST_FIELDS if c not in ("id", "transaction_timestamp")])
    dep = F.when(F.col("transaction_type") == DEPOSIT,
                 F.struct(ts.isNull().alias("_late"), ts.alias("transaction_timestamp"), F.col("id")))
    return [F.min(first).alias("first"), F.max(dep).alias("last_deposit")]


def id_month(ts: Column) -> Column:
    """The calendar month a transaction id is filed under; a missing timestamp files under 0001-01.

    Copies of a transaction share its timestamp, so a re-sent id always
    lands in the same month as its first delivery.
    """
    return F.coalesce(F.trunc(ts.cast("date"), "month"), F.lit("0001-01-01").cast("date"))


def seen_ids(tx: DataFrame) -> DataFrame:
    """Distinct transaction ids with their filing month, kept so a later batch applies only new ids."""
    return tx.select(id_month(F.col("transaction_timestamp")).alias("id_month"), "id").distinct()
